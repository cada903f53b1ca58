"""Personal data in text, disguised or not, at its place in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
pattern.  People also disguise them ("jo (at) mail (dot) org", digits as
words, look-alike letters).  A chain of rewriting steps turns such text into
its plain form and records for every character it writes which source
characters it came from, so that whatever the patterns find in the plain form
is reported at its true place.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like the Latin letter below them.
LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXaeopcyxijsdgABEZHIKMNOPTYXo")
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {word: str(i) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for i, word in enumerate(words.split())}
DIGIT_WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
DOT_WORD, AT_WORD = "(?:dot|punkt|point|punto)", "(?:at|arobase|arroba)"

HIDDEN = re.compile(f"[{INVISIBLE}Ͱ-ϿЀ-ԯ٠-٩！-～]")
BRACKETED_AT = re.compile(rf"\s*[\[({{<]\s*(?:{AT_WORD}|@)\s*[\])}}>]\s*", re.I)
BRACKETED_DOT = re.compile(rf"\s*[\[({{<]\s*(?:{DOT_WORD}|\.)\s*[\])}}>]\s*", re.I)
# A bare "at" only counts where a host with a spelled dot and one of these endings follows.
ENDING = "(?:com|org|net|edu|gov|info|io|eu|de|fr|es|at|ch|uk|us)"
BARE_AT = re.compile(rf"(?<=[A-Za-z0-9])\s+{AT_WORD}\s+(?=[A-Za-z0-9-]+(?:\s+{DOT_WORD}\s+[A-Za-z0-9-]+)*"
                     rf"\s+{DOT_WORD}\s+{ENDING}\b)", re.I)
BARE_DOT = re.compile(rf"(?<=[A-Za-z0-9])\s+{DOT_WORD}\s+(?=[A-Za-z0-9])", re.I)
SPELLED = re.compile(rf"\b{DIGIT_WORD}(?:[\s-]+{DIGIT_WORD})+\b", re.I)
BETWEEN_DIGITS = re.compile(r"[\s-]+")
WORD = re.compile(r"\w+")
SPELLED_DOT = re.compile(rf"\b{DOT_WORD}\b", re.I)
BRACKETED = re.compile(rf"[\[({{<]\s*(?:\.|@|{AT_WORD})\s*[\])}}>]", re.I)


def _emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(end, at + 1))
    return found


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c not in " -"] if len(text) <= 37 else []
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(c in "0123456789" for c in text) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier written plainly; ends are exclusive.

    Matches of a kind are leftmost and do not overlap; one that fails its
    check (octets, Luhn sum, number of digits) is dropped without a retry.
    """
    spans = [("email", *span) for span in _emails(text)]
    for kind, pattern, valid in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return in_order(spans)


def in_order(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class Rewriting:
    """A text under rewriting, with the source span of every character."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, pattern: re.Pattern, plain) -> None:
        """Puts ``plain(match)`` in place of each match; its characters stand for the whole match."""
        out, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            new = plain(m[0])
            out += [self.text[done:a], new]
            starts += [*self.starts[done:a], *[self.starts[a]] * len(new)]
            ends += [*self.ends[done:a], *[self.ends[b - 1]] * len(new)]
            done = b
        if done:
            self.text = "".join([*out, self.text[done:]])
            self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]


def _plain_letter(c: str) -> str:
    if c in INVISIBLE:
        return ""
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    digit = unicodedata.digit(c, None)
    return c.translate(LOOK_ALIKES) if digit is None else str(digit)


def _lower(text: str) -> str:
    """Lower case, with the odd letters that a pattern takes for s and i when it ignores case."""
    return text.replace("ſ", "s").replace("ı", "i").replace("İ", "i").lower()


def _digits(words: str) -> str:
    return "".join(DIGIT_WORDS[_lower(w)] for w in BETWEEN_DIGITS.split(words))


def _is_disguised(text: str) -> bool:
    """Whether the text shows any sign of a disguise; cheap, as most texts have none."""
    if not text.isascii() and HIDDEN.search(text):
        return True
    low = text.lower()
    if any(word in low for word in ("dot", "punkt", "point", "punto")) and SPELLED_DOT.search(low):
        return True
    if any(sign in low for sign in "([{<") and BRACKETED.search(low):
        return True
    return "11" in "".join(["1" if word in DIGIT_WORDS else "0" for word in WORD.findall(_lower(text))])


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that show only once their disguise is undone, at their source places."""
    if not _is_disguised(text):
        return []
    plain = Rewriting(text)
    plain.replace(HIDDEN, _plain_letter)
    plain.replace(SPELLED, _digits)
    for pattern, sign in ((BRACKETED_AT, "@"), (BARE_AT, "@"), (BRACKETED_DOT, "."), (BARE_DOT, ".")):
        plain.replace(pattern, lambda _, sign=sign: sign)
    return [(kind, plain.starts[a], plain.ends[b - 1]) for kind, a, b in plain_spans(plain.text)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans: an array of (kind, start, end, plain) in order of start.

    Offsets count code points of the whole text.  ``plain`` is false for an
    identifier in disguise; one that lies within a plain one of its kind is
    left out.  Null and empty texts have no spans; other columns are ignored;
    an empty table gives no rows.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            plain = plain_spans(text or "")
            hidden = [s for s in disguised_spans(text or "")
                      if not any(s[0] == kind and start <= s[1] and s[2] <= end for kind, start, end in plain)]
            known = set(plain)
            out.append([{"kind": s[0], "start": s[1], "end": s[2], "plain": s in known}
                        for s in in_order(plain + hidden)])
        return pd.Series(out, dtype=object)

    return docs.select("doc_id", spans("text").alias("spans"))

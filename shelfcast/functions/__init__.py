"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from shelfcast.functions.measures import (
    line_amount, money, ratio6, zero_if_null,
)

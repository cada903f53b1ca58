"""Building blocks composed by the jobs in :mod:`shelfcast.plans`."""

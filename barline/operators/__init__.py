"""DataFrame -> DataFrame operators: scope, normalisation, quality rules, indicators,
models, delivery replay, reports, calendars and synthetic bars."""

"""The batch queries and the DuckDB statements that state what they return."""

from eventscope.plans import clickstream, clickstream_lines, customers, daily_load, logins, orders, quality, weblog

MODULES = [clickstream, clickstream_lines, customers, daily_load, weblog, logins, orders, quality]


def oracle_pairs():
    """(name, query function, SQL) for every query that has a ``NAME_SQL`` constant beside it."""
    pairs = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr != "SQL_TRIM":
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    pairs.append((name, fn, getattr(mod, attr)))
    return sorted(pairs, key=lambda p: p[0])

"""Registry of queries (the public functions of this package's modules) and their reference SQL, keyed by name."""

from __future__ import annotations

import inspect

from forgepulse.queries import (
    actors,
    dashboard,
    estimated,
    event_upkeep,
    graphs,
    ingest,
    repairs,
    repos,
    streams,
    watch_table,
)

QUERIES = {
    name: function
    for module in (
        ingest,
        watch_table,
        repairs,
        event_upkeep,
        dashboard,
        repos,
        actors,
        graphs,
        streams,
        estimated,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

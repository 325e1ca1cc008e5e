"""Composing the reference SQL statements from named parts."""

from __future__ import annotations


def with_views(sql: str, **views: str) -> str:
    """``sql`` evaluated with each keyword bound as a named subquery (CTE).

    The statement itself may carry its own ``WITH`` clause; it is nested as a
    subquery so that the two clauses do not collide.
    """
    ctes = ", ".join(f"{name} AS ({body})" for name, body in views.items())
    return f"WITH {ctes} SELECT * FROM ({sql}) AS q"

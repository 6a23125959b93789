"""Composition of reference SQL from named common table expressions."""

from __future__ import annotations


def compose(ctes: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), ... final``; later bodies may read earlier names."""
    if not ctes:
        return final
    parts = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes)
    return f"WITH {parts}\n{final}"

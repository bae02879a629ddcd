"""Column naming helpers."""

from __future__ import annotations

import re


def snake_case(name: str) -> str:
    """Lower-case a label and join its words with underscores ('Run of River' -> 'run_of_river')."""
    return re.sub(r"[^0-9a-z]+", "_", str(name).strip().lower()).strip("_")

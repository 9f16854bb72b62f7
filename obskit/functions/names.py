"""Column-name normalisations, as Python (for schemas) and as Spark expressions (for header text)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_FORMS = ("basic", "slug", "units")


def normalize_name(name: str, form: str = "slug") -> str:
    """Normalise one column name.

    basic: trimmed, lower-cased, each space becomes '_'.
    slug: lower-cased, each run of characters other than a-z and 0-9 becomes one '_',
    leading and trailing '_' removed.
    units: like slug, after '%' becomes 'pct' and '/' becomes '_per_'.
    """
    if form == "basic":
        return name.strip().lower().replace(" ", "_")
    s = name.lower()
    if form == "units":
        s = s.replace("%", "pct").replace("/", "_per_")
    elif form != "slug":
        raise ValueError(f"unknown name form {form!r}; expected one of {NAME_FORMS}")
    return re.sub(r"[^a-z0-9]+", "_", s).strip("_")


def normalize_name_col(c: Column, form: str = "slug") -> Column:
    """Spark expression form of :func:`normalize_name` for names held in data."""
    if form == "basic":
        return F.replace(F.lower(F.trim(c)), F.lit(" "), F.lit("_"))
    s = F.lower(c)
    if form == "units":
        s = F.replace(F.replace(s, F.lit("%"), F.lit("pct")), F.lit("/"), F.lit("_per_"))
    elif form != "slug":
        raise ValueError(f"unknown name form {form!r}; expected one of {NAME_FORMS}")
    return F.regexp_replace(F.regexp_replace(s, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")

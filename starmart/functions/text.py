"""String functions for generating slugs and surrogate keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column

NULL_MARKER = "_surrogate_key_null_"

# (pattern, replacement) pairs, applied in order to turn lowercase text into a slug.
_SLUG_REPLACEMENTS = (
    ("[ -]+", "_"),
    ("[^a-z0-9_]+", ""),
    ("^(?=[0-9])", "_"),
)


def slugify(text: Expression) -> Column:
    """Convert text to an identifier of ``a-z``, digits and underscores with no leading digit."""
    # Replace I and dotted I (U+0130) first because lowercasing them depends on the JVM's locale.
    slug = F.lower(F.regexp_replace(as_column(text), "[Iİ]", "i"))
    for pattern, replacement in _SLUG_REPLACEMENTS:
        slug = F.regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the ``slugify`` rules to a column name."""
    slug = name.lower()
    for pattern, replacement in _SLUG_REPLACEMENTS:
        slug = re.sub(pattern, replacement, slug)
    return slug


def surrogate_key(
    fields: Sequence[Expression], null_marker: str = NULL_MARKER
) -> Column:
    """Return the MD5 hash of the hyphen-joined fields, replacing nulls with ``null_marker``.

    To reproduce existing keys, pass the marker they were generated with. An empty marker produces
    legacy keys, which do not distinguish nulls from empty strings. Hyphens are not escaped, so
    ``('a-b', 'c')`` and ``('a', 'b-c')`` collide.
    """
    if isinstance(fields, str | Column) or not fields:
        raise ValueError("Expected a list with at least one field.")
    parts = F.array(*(as_column(field).cast("string") for field in fields))
    return F.md5(F.array_join(parts, "-", null_marker))

"""Display labels, category fit and JSON renderings."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge.profile import DEFAULT_PROFILE, Profile


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def category_label(category: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Label of a category code; an unknown code prints itself; NULL or '' is 'Unknown'."""
    labels = {code: profile.category_label(code) for code in profile.category_codes()}
    return F.coalesce(F.try_element_at(_map_literal(labels), category), F.nullif(category, F.lit("")),
                      F.lit("Unknown"))


def category_fit(category: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Tenant fit 0 to 3 of a category; unknown and NULL codes are 3."""
    return F.coalesce(F.try_element_at(_map_literal(profile.category_fit), category), F.lit(3))


def list_json(items: Column) -> Column:
    """Compact JSON text of a list, NULL when the list is NULL or empty.

    ``to_json`` leaves out NULL struct fields, so link signals and the
    address-count signal each keep only their own keys.
    """
    return F.when(F.coalesce(F.size(items), F.lit(0)) > 0, F.to_json(items))

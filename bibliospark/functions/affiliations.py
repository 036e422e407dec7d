"""Author and affiliation list cleaning, written with Spark's higher-order
array functions so a row's lists are handled inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliospark.functions.text import _c, empty_if_null, sorted_set, ws_trim

# Placeholder entries the publisher pages put among author names.
AUTHOR_BOILERPLATE = "Search about this author"
PROFILE_LINK = "View Profile"


def first_line(c) -> Column:
    """Text before the first line break."""
    return F.substring_index(_c(c), "\n", 1)


def clean_names(arr, drop_boilerplate: bool = False, cut_lines: bool = False) -> Column:
    """Author names: trimmed, non-empty, distinct, sorted by code point.

    drop_boilerplate removes entries equal to the 'Search about this author'
    placeholder; cut_lines keeps each entry's text before its first line break
    (which drops trailing 'View Profile' lines).
    """
    a = empty_if_null(arr)
    if drop_boilerplate:
        a = F.filter(a, lambda x: x.isNull() | (x != AUTHOR_BOILERPLATE))
    if cut_lines:
        a = F.transform(a, first_line)
    a = F.filter(F.transform(a, ws_trim), lambda x: x.isNotNull() & (x != ""))
    return sorted_set(a)


def clean_locations(arr, drop_profile_link: bool = True) -> Column:
    """Affiliation lines: each entry's first line, 'View Profile' deleted,
    trimmed; empty entries dropped, order and repeats kept."""
    a = F.transform(empty_if_null(arr), first_line)
    if drop_profile_link:
        a = F.transform(a, lambda x: F.replace(x, F.lit(PROFILE_LINK), F.lit("")))
    return F.filter(F.transform(a, ws_trim), lambda x: x.isNotNull() & (x != ""))


def _leading_fields(locations) -> Column:
    """Untrimmed first two comma fields of every location, flattened."""
    return F.flatten(
        F.transform(empty_if_null(locations), lambda x: F.slice(F.split(x, ","), 1, 2))
    )


def _last_fields(locations) -> Column:
    """Untrimmed last comma field of every location."""
    return F.transform(empty_if_null(locations), lambda x: F.substring_index(x, ",", -1))


def _trimmed_set(arr) -> Column:
    a = F.filter(F.transform(arr, ws_trim), lambda x: x.isNotNull() & (x != ""))
    return sorted_set(a)


def affiliation_universities(locations) -> Column:
    """The set of the first two comma fields of every location, trimmed,
    non-empty and sorted. A two-field location adds its country too."""
    return _trimmed_set(_leading_fields(locations))


def affiliation_countries(locations) -> Column:
    """The set of last comma fields, trimmed and sorted; empty when the
    untrimmed last-field set equals the untrimmed set behind the universities
    (single-field locations name no country). Comparing before trimming keeps
    'Singapore, Singapore' as a country."""
    lead = sorted_set(_leading_fields(locations))
    last = sorted_set(_last_fields(locations))
    return F.when(lead == last, F.array().cast("array<string>")).otherwise(_trimmed_set(last))

"""Text expressions over model names and error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def manufacturer_token(model_text: Column | str = "aircraft_model_text") -> Column:
    """Model text up to its first space character, with no trimming or case folding.

    'De Novo 8' gives 'De'; '' or a leading space gives ''; NULL stays NULL. Only the
    space character splits.
    """
    c = F.col(model_text) if isinstance(model_text, str) else model_text
    return F.substring_index(c, " ", 1)


def trim_white(text: Column) -> Column:
    """Text without the ASCII white space around it: spaces, tabs, line breaks and form feeds."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def error_class(error: Column | str = "error") -> Column:
    """Error text before its first ':' with surrounding spaces removed (whole text if none)."""
    c = F.col(error) if isinstance(error, str) else error
    return F.trim(F.substring_index(c, ":", 1))


# Seconds from year 1 to the end of year 9999: what a timestamp can show.
MIN_SECONDS, MAX_SECONDS = -62_135_596_800, 253_402_300_799


def whole_seconds(text: Column | str) -> Column:
    """Text read as a whole number (optionally signed, a zero fraction allowed); NULL if it isn't one or doesn't fit."""
    c = trim_white(F.col(text) if isinstance(text, str) else text)
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.0*)?$"), c.try_cast("decimal(38,6)").try_cast("bigint"))


def epoch_text_to_ts(text: Column | str) -> Column:
    """Epoch seconds given as whole-number text, as a timestamp; NULL if not whole or beyond year 9999."""
    seconds = whole_seconds(text)
    return F.timestamp_seconds(F.when(seconds.between(MIN_SECONDS, MAX_SECONDS), seconds))

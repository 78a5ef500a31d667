"""Normalized match keys for inconsistently entered names and identifiers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim, upper, when

from routeledger.functions.units import as_column


def name_key(name: Column | str) -> Column:
    """Normalize a company name: lowercase it, strip Spanish accents, and keep only a-z and digits."""
    return regexp_replace(translate(lower(name), "áéíóúüñ", "aeiouun"), "[^a-z0-9]", "")


def invoice_key(invoice_no: Column | str) -> Column:
    """Normalize an invoice number: keep only ASCII letters and digits, and uppercase the result."""
    return upper(regexp_replace(invoice_no, "[^A-Za-z0-9]", ""))


def lot_key(lot_no: Column | str) -> Column:
    """Normalize a lot number: trim spaces and uppercase ASCII letters."""
    return translate(trim(lot_no), string.ascii_lowercase, string.ascii_uppercase)


def iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date in year 1 or later. Returns null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )

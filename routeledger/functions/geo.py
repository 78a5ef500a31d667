"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    conv,
    cos,
    count,
    floor,
    lit,
    nanvl,
    radians,
    regexp_extract,
    sin,
    size,
    sqrt,
    struct,
    translate,
    try_divide,
    upper,
    when,
)

from routeledger.functions.units import as_column

EARTH_RADIUS_M = 6_371_000.0

_DEGREES = "decimal(23,20)"
_SUM_OF_DEGREES = "decimal(33,20)"

_ANGLE = r"""([0-9]{1,3})°([0-5]?[0-9])'([0-5]?[0-9](?:\.[0-9]+)?)\""""
_DMS_PATTERN = rf"\A{_ANGLE}([NSns]){_ANGLE}([EWew])\z"


def is_valid_coordinate(lat: Column | str, lng: Column | str) -> Column:
    """Check that latitude and longitude are in range. Returns false for null and NaN, and never returns null."""
    return coalesce((F.abs(lat) <= 90) & (F.abs(lng) <= 180), lit(False))


def great_circle_m(
    lat_a: Column | str, lng_a: Column | str, lat_b: Column | str, lng_b: Column | str
) -> Column:
    """Return the haversine distance in metres between two coordinates given in degrees."""
    lat_a, lng_a, lat_b, lng_b = map(as_column, (lat_a, lng_a, lat_b, lng_b))
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(
        _haversine(lat_b - lat_a) + cos_lat_product * _haversine(lng_b - lng_a)
    )
    # For antipodal points, rounding error can push the half chord above 1, where the arcsine is NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(half_chord), asin(lit(1.0)))


def mean_degrees(angle: Column | str) -> Column:
    """Aggregate to the arithmetic mean, summing as decimals so that the result is independent of row order."""
    return try_divide(
        F.sum(as_column(angle).cast(_DEGREES)).cast("double"), count(angle)
    )


def array_mean_degrees(angles: Column | str) -> Column:
    """Compute `mean_degrees` over the elements of an array."""
    zero = lit(0).cast(_SUM_OF_DEGREES)
    total = aggregate(
        angles,
        zero,
        lambda acc, angle: (acc + angle.try_cast(_DEGREES)).cast(_SUM_OF_DEGREES),
    )
    return try_divide(total.cast("double"), size(angles))


def to_cartesian(lat: Column | str, lng: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates `x`, `y` and `z`, in metres.

    A grid on these axes has no discontinuity at the poles or the antimeridian, and the Euclidean distance between two
    points never exceeds their great-circle distance.
    """
    lat, lng = radians(lat), radians(lng)
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lng),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lng),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def z_order(lat: Column | str, lng: Column | str) -> Column:
    """Return the Z-order (Morton) code on a grid of roughly 10 m cells. Sorting by it preserves spatial locality."""
    cells_per_degree = 10_000
    row = floor((as_column(lat) + 90) * cells_per_degree)
    column = floor((as_column(lng) + 180) * cells_per_degree)
    return _spread_bits(row) * 2 + _spread_bits(column)


def parse_dms(text: Column | str) -> Column:
    """Parse a DMS string like `12°03'41.5"S 118°20'07.0"W` into a struct of `lat` and `lng`, or null if invalid.

    Spaces are ignored, hemisphere letters are case-insensitive, and primes are accepted in place of quotation marks.
    """
    normalized = translate(text, "′″ ", "'\"")

    def parse_angle(first_group: int, negative_hemisphere: str) -> Column:
        *parts, hemisphere = (
            regexp_extract(normalized, _DMS_PATTERN, first_group + n) for n in range(4)
        )
        degrees, minutes, seconds = (part.try_cast("double") for part in parts)
        return (degrees + minutes / 60 + seconds / 3600) * when(
            upper(hemisphere) == negative_hemisphere, -1
        ).otherwise(1)

    lat = parse_angle(1, "S")
    lng = parse_angle(5, "W")
    return when(
        is_valid_coordinate(lat, lng), struct(lat.alias("lat"), lng.alias("lng"))
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def _spread_bits(number: Column) -> Column:
    """Interleave the bits with zeros by parsing the binary digits as base 4."""
    return conv(F.bin(number), 4, 10).cast("long")

"""Locations, written ``(Decimal('41.2'), Decimal('-24.0'))`` with the latitude first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, regexp_extract, sin, sqrt, when
from pyspark.sql.types import DecimalType

from fraudsieve.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# Regexes that capture each coordinate from a location string.
LATITUDE_PATTERN = r"Decimal\('([\d.-]+)"
LONGITUDE_PATTERN = r", Decimal\('([\d.-]+)"


def extract_coordinates(location: ColumnOrName) -> tuple[Column, Column]:
    """Extract latitude and longitude strings, empty if missing and without any exponent."""
    return (
        regexp_extract(location, LATITUDE_PATTERN, 1),
        regexp_extract(location, LONGITUDE_PATTERN, 1),
    )


def parse_coordinate_decimal(text: ColumnOrName, scale: int = 0) -> Column:
    """Parse a coordinate string as a decimal of precision 10, rounding half away from zero.

    The default gives the whole degrees used as model features; ``scale=7`` keeps centimetres.
    """
    return as_column(text).try_cast(DecimalType(10, scale))


def parse_rounded_coordinates(location: ColumnOrName) -> tuple[Column, Column]:
    """Parse latitude and longitude rounded to whole degrees, without range validation."""
    latitude, longitude = extract_coordinates(location)
    return parse_coordinate_decimal(latitude), parse_coordinate_decimal(longitude)


def parse_coordinates(location: ColumnOrName) -> tuple[Column, Column]:
    """Parse latitude and longitude as doubles, without range validation."""
    latitude, longitude = extract_coordinates(location)
    return latitude.try_cast("double"), longitude.try_cast("double")


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    lat_term = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    lon_term = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    chord = sqrt(lat_term**2 + cos(radians(lat1)) * cos(radians(lat2)) * lon_term**2)
    return 2 * EARTH_RADIUS_KM * asin(when(chord > 1, 1.0).otherwise(chord))

"""Brazilian state and region lookups, and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from freightlens.functions.bands import first_match

EARTH_RADIUS_KM = 6371.0
UNKNOWN_REGION = "Other"

# The five regions of Brazil, each mapping state codes to state names.
REGIONS = {
    "Southeast": {
        "SP": "São Paulo",
        "RJ": "Rio de Janeiro",
        "MG": "Minas Gerais",
        "ES": "Espírito Santo",
    },
    "South": {"RS": "Rio Grande do Sul", "SC": "Santa Catarina", "PR": "Paraná"},
    "Northeast": {
        "BA": "Bahia",
        "PE": "Pernambuco",
        "CE": "Ceará",
        "MA": "Maranhão",
        "PB": "Paraíba",
        "RN": "Rio Grande do Norte",
        "AL": "Alagoas",
        "SE": "Sergipe",
        "PI": "Piauí",
    },
    "North": {
        "PA": "Pará",
        "AM": "Amazonas",
        "RO": "Rondônia",
        "AC": "Acre",
        "AP": "Amapá",
        "RR": "Roraima",
        "TO": "Tocantins",
    },
    "Central-West": {
        "DF": "Distrito Federal",
        "GO": "Goiás",
        "MT": "Mato Grosso",
        "MS": "Mato Grosso do Sul",
    },
}


def state_to_region(state: Column) -> Column:
    rules = [(state.isin(*states), region) for region, states in REGIONS.items()]
    return first_match(rules, UNKNOWN_REGION)


def state_name(state: Column) -> Column:
    """Map a state code to its full name. Unknown codes are returned unchanged."""
    rules = [
        (state == code, name)
        for states in REGIONS.values()
        for code, name in states.items()
    ]
    return first_match(rules, state)


def haversine_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two ``lat``/``lng`` structs given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(origin.lat)) * cos(radians(destination.lat))
    hav_lat = haversine(destination.lat - origin.lat)
    hav_angle = hav_lat + cos_lat_product * haversine(destination.lng - origin.lng)
    clamped = when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))

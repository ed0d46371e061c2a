"""Customer state codes to full state names for maps and exports."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTRY = "Brazil"

# The 27 two-letter federal unit codes of Brazil and their names (ASCII
# spelling), in alphabetical order of code. Only these exact upper-case codes
# get a name; any other value maps to NULL.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapa",
    "BA": "Bahia",
    "CE": "Ceara",
    "DF": "Distrito Federal",
    "ES": "Espirito Santo",
    "GO": "Goias",
    "MA": "Maranhao",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Para",
    "PB": "Paraiba",
    "PE": "Pernambuco",
    "PI": "Piaui",
    "PR": "Parana",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondonia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "Sao Paulo",
    "TO": "Tocantins",
}


def state_name(code: Column) -> Column:
    """Full state name for an exact code, NULL otherwise (a literal map lookup)."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_NAMES.items())])
    return F.when(code.isNotNull(), F.try_element_at(mapping, code))


def country() -> Column:
    return F.lit(COUNTRY)

"""Vehicle registry labels, and the column names and keys derived from them."""

import unicodedata
from typing import NamedTuple

# The six fuel classes and the raw labels that each one covers. Hybrids count as electric.
FUEL_CLASSES = {
    "Álcool": ("ALCOOL", "ALCOOL/GAS NATURAL COMBUSTIVEL"),
    "GNV": (
        "ALCOOL/GAS NATURAL VEICULAR",
        "DIESEL/GAS NATURAL VEICULAR",
        "GAS NATURAL VEICULAR",
        "GASOLINA/ALCOOL/GAS NATURAL",
        "GASOLINA/GAS NATURAL VEICULAR",
    ),
    "Flex": ("ALCOOL/GASOLINA",),
    "Diesel": ("DIESEL", "DIESEL/GAS NATURAL COMBUSTIVEL"),
    "Elétrico": (
        "ELETRICO/FONTE EXTERNA",
        "ELETRICO/FONTE INTERNA",
        "GASOLINA/ALCOOL/ELETRICO",
        "GASOLINA/ELETRICO",
    ),
    "Gasolina": ("GASOL/GAS NATURAL COMBUSTIVEL", "GASOLINA"),
}

# The ten vehicle types that the estimate covers.
LIGHT_TYPES = ("AUTOMOVEL", "UTILITARIO", "CAMINHONETE", "CAMIONETA")
HEAVY_TYPES = ("CAMINHAO", "CAMINHAO TRATOR", "MICROONIBUS", "ONIBUS")
TWO_WHEEL_TYPES = ("MOTOCICLETA", "MOTONETA")
SUPPORTED_TYPES = LIGHT_TYPES + HEAVY_TYPES + TWO_WHEEL_TYPES

# Registry placeholders for an unknown state, plus their mojibake forms (UTF-8 decoded as Latin-1).
PLACEHOLDER_STATES = (
    "Não Identificado",
    "Não se Aplica",
    "Sem Informação",
    "NÃ£o Identificado",
    "NÃ£o se Aplica",
    "Sem InformaÃ§Ã£o",
)

# The fuel classes that each vehicle type can run on.
FUELS_BY_TYPE = {
    "AUTOMOVEL": ("GNV", "Flex", "Álcool", "Gasolina", "Elétrico"),
    "UTILITARIO": ("Flex", "Gasolina", "Elétrico"),
    "CAMINHONETE": ("Gasolina", "Diesel", "Elétrico"),
    "CAMIONETA": ("Gasolina", "Diesel", "Elétrico"),
    **dict.fromkeys(HEAVY_TYPES, ("Diesel",)),
    **dict.fromkeys(TWO_WHEEL_TYPES, ("Gasolina",)),
}


def slug(label: str) -> str:
    """Normalize a label to the form used in the estimate: lowercase, without accents or spaces."""
    ascii_label = unicodedata.normalize("NFD", label).encode("ascii", "ignore").decode()
    return ascii_label.lower().replace(" ", "")


class Pair(NamedTuple):
    """A valid combination of vehicle type and fuel class."""

    tipo: str
    combustivel: str

    @property
    def type_column(self) -> str:
        """Name of the wide-format column that holds the vehicle type's total."""
        return slug(self.tipo)

    @property
    def fuel_column(self) -> str:
        """Name of the wide-format column that holds the fuel class's total."""
        return slug(self.combustivel)

    @property
    def cell(self) -> str:
        """Name of the wide-format column that holds the vehicle count for this type and fuel."""
        return f"{self.type_column}_{self.fuel_column}"

    @property
    def alternatives(self) -> list["Pair"]:
        """Pairs with the same vehicle type and a different fuel class."""
        return [
            other
            for other in TYPE_FUEL_PAIRS
            if other.tipo == self.tipo and other != self
        ]


TYPE_FUEL_PAIRS = tuple(
    Pair(tipo, fuel) for tipo, fuels in FUELS_BY_TYPE.items() for fuel in fuels
)
FUEL_CLASS_BY_LABEL = {
    label: fuel for fuel, labels in FUEL_CLASSES.items() for label in labels
}

# Wide tables have one column per fuel class and vehicle type. These map column names to labels.
FUEL_COLUMNS = {slug(fuel): fuel for fuel in FUEL_CLASSES}
TYPE_COLUMNS = {slug(tipo): tipo for tipo in SUPPORTED_TYPES}

STATE_YEAR_KEY = ("ano", "uf")
MUNICIPALITY_KEY = ("uf", "municipio")
MUNICIPALITY_YEAR_KEY = ("ano", "uf", "municipio")
FUEL_KEY = ("ano", "uf", "municipio", "combustivel")
ESTIMATE_KEY = ("ano", "uf", "tipo", "combustivel")

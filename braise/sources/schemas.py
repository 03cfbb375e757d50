"""Declared schemas of the raw inputs.

Exports are read with these schemas instead of inferred types, so that codes
keep their leading zeros and a changed delivery fails loudly.  Readers take
only the declared columns, so extra columns in a delivery are tolerated.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEATHER_KEYS = ["LAMBX", "LAMBY", "DATE"]
WEATHER_MEASURES = [
    "T", "FF", "HU", "Q", "PRELIQ", "PRENEI", "ETP", "EVAP", "PE",
    "SWI", "SSWI_10J", "WG_RACINE", "SSI", "TINF_H", "TSUP_H",
]
WEATHER = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in WEATHER_KEYS]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES]
)

TREE_HEALTH = ["SFCOEUR", "SFDORGE", "SFGELIV", "SFGUI", "SFPIED"]
TREE_COLUMNS = ["CAMPAGNE", "IDP", "A", "ESPAR", "VEGET", "V", "HTOT", "AGE", "C13"] + TREE_HEALTH
TREES = T.StructType([T.StructField(c, T.StringType()) for c in TREE_COLUMNS])

PLOT_SITE_CODES = ["GRECO", "SER", "PENTEXP", "ASPERITE", "ACCES", "INCID", "NINCID", "ANPYR", "DPYR"]
PLOT_COLUMNS = ["CAMPAGNE", "IDP", "XL", "YL", "DATEPOINT"] + PLOT_SITE_CODES
PLOTS = T.StructType([T.StructField(c, T.StringType()) for c in PLOT_COLUMNS])

TOWNS = T.StructType([
    T.StructField("code_insee", T.StringType()),
    T.StructField("latitude_centre", T.DoubleType()),
    T.StructField("longitude_centre", T.DoubleType()),
])

FIRE_COLUMNS = ["numero", "departement", "code_insee", "date_premiere_alerte", "surface_parcourue_m2"]
FIRES = T.StructType([
    T.StructField("numero", T.LongType()),
    T.StructField("departement", T.StringType()),
    T.StructField("code_insee", T.StringType()),
    T.StructField("date_premiere_alerte", T.StringType()),
    T.StructField("surface_parcourue_m2", T.DoubleType()),
])

RAW_SCHEMAS = {
    "weather_hist": WEATHER,
    "weather_recent": WEATHER,
    "tree_measures": TREES,
    "plot_sites": PLOTS,
    "town_centres": TOWNS,
    "fire_alerts": FIRES,
}

#: Where a text export differs from a header with the table's own column names.
EXPORT_FORMATS = {
    "fire_alerts": {"banner": 3, "names": ["Numéro", "Département", "Code INSEE", "Date de première alerte",
                                           "Surface parcourue (m2)"]},
}

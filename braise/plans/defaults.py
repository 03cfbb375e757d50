"""Column names and default parameters of the wildfire-risk tables."""

from __future__ import annotations

CELL = ["LAMBX", "LAMBY"]
PERIOD_START = 20150101
PERIOD_END = 20241231
SPINE_FIRST_YEAR = 2015
SPINE_LAST_YEAR = 2024
SEASON_FIRST_MONTH = 5
SEASON_LAST_MONTH = 10
TRAIN_LAST_YEAR = 2023
TEST_YEAR = 2024
NEGATIVE_RATIO = 20
SEED = 42
THRESHOLD = 0.3

# Departments dropped as overseas territories; 975 is not among them.
OVERSEAS_DEPARTMENTS = ["971", "972", "973", "974", "976"]

PANEL_COLUMNS = [
    "LAMBX", "LAMBY", "DATE", "ANNEE", "MOIS", "JOUR", "MOIS_NUM",
    "T", "FF", "HU", "Q", "PRELIQ", "PRENEI", "ETP", "EVAP", "PE",
    "SWI", "SSWI_10J", "WG_RACINE", "SSI", "TINF_H", "TSUP_H", "YEAR_KEY",
    "PLUIE_7J", "PLUIE_30J", "T_MOY_7J", "T_MAX_7J", "HU_MOY_7J", "FF_MAX_7J",
    "ETP_7J", "BILAN_HYDRO_7J", "SWI_DIFF_7J", "JOURS_SANS_PLUIE_30J", "SIN_SAISON", "COS_SAISON",
]

TREE_STAT_COLUMNS = [
    "nb_arbres", "nb_arbres_renseignes", "nb_vivants", "pct_resineux", "volume_total",
    "hauteur_moyenne", "age_moyen", "pct_probleme_sanitaire", "pct_mortalite",
]
SITE_COLUMNS = ["XL", "YL", "DATEPOINT", "GRECO", "SER", "PENTEXP", "ASPERITE", "ACCES", "INCID", "NINCID",
                "ANPYR", "DPYR"]
SITE_CODES = ["GRECO", "SER", "PENTEXP", "ASPERITE", "ACCES", "INCID", "NINCID", "ANPYR", "DPYR"]
VEGETATION_PAYLOAD = ["IDP"] + TREE_STAT_COLUMNS + SITE_COLUMNS + ["DIST_MAILLE_M"]
VEGETATION_COLUMNS = ["LAMBX", "LAMBY", "ANNEE"] + VEGETATION_PAYLOAD

LABEL_COLUMNS = ["LAMBX", "LAMBY", "ANNEE", "MOIS", "JOUR", "NB_INCENDIES", "SURFACE_TOTALE_M2", "INCENDIE"]
TRAINING_COLUMNS = PANEL_COLUMNS + VEGETATION_PAYLOAD + ["INCENDIE"]

# Inputs of the logistic model.
LOGISTIC_FEATURES = [
    "T", "FF", "HU", "PRELIQ", "ETP", "SWI", "SSWI_10J", "SSI", "WG_RACINE", "T_MOY_7J",
    "SIN_SAISON", "COS_SAISON", "pct_resineux", "volume_total", "hauteur_moyenne", "age_moyen",
    "pct_mortalite", "pct_probleme_sanitaire", "MOIS", "JOUR",
]
VEGETATION_INPUTS = ["pct_resineux", "volume_total", "hauteur_moyenne", "age_moyen", "pct_mortalite",
                     "pct_probleme_sanitaire"]
WEATHER_INPUTS = [c for c in LOGISTIC_FEATURES if c not in VEGETATION_INPUTS]
# Columns that are not model inputs of the forest and the network.
NON_FEATURES = ["INCENDIE", "DATE", "DATEPOINT", "IDP"]
SCORE_COLUMNS = ["DATE", "LAMBX", "LAMBY", "INCENDIE", "fire_probability", "predicted_fire"]

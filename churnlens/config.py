"""Business constants of the churn workload.

Only the plans and this module know the Spanish column names and thresholds; the
operators are parameterised by column name.
"""

from __future__ import annotations

# Rarity thresholds, as shares of a row count (strict "<" comparisons).
PROFESSION_SHARE = 0.01
KINSHIP_SHARE = 0.03
OUTCOME_SHARE = 0.01
CATEGORY_SHARE = 0.01

# Observation notes younger than this many days before the as-of time are analysed.
NOTES_WINDOW_DAYS = 300

# Last fees must lie strictly between these bounds.
FEE_LOWER = 0
FEE_UPPER = 1_200_000

# Households listing this many spouses or mothers are dropped as implausible.
KINSHIP_CAP = 2

# Holder name used by the source system when the holder is unknown.
PLACEHOLDER_HOLDER = "SIN INFORMACION"

# Default for a missing plan or holder profession after the member join.
UNIDENTIFIED = "No Identificada"

# Collection-attempt outcomes kept as features, with their column names.
OUTCOME_COLUMNS = {
    "Gestión de recaudo exitosa": "gestionExitosa",
    "Gestión de recaudo no exitosa": "gestionNoExitoso",
    "Gestión no ejecutada para el día planeado": "gestionNoEjecutada",
    "Gestión de recaudo cambio en cuotas de carpeta de pagos del cliente": "gestionCambioCuotas",
}

# Normalised member professions counted per holder, with their column names.
PROFESSION_COLUMNS = {
    "agricultor": "agricultor",
    "comerciante": "comerciante",
    "docente": "docente",
    "empleado": "empleado",
    "estudiante": "estudiante",
    "hogar": "hogar",
    "independiente": "independiente",
    "oficios varios": "oficiosVarios",
    "pensionado": "pensionado",
}

# Normalised kinships counted per holder (value and column name coincide).
KINSHIP_COLUMNS = {k: k for k in ["esposa", "esposo", "hermana", "hermano", "hija", "hijo", "madre"]}

# Kinship value of the holder's own member row, never counted.
HOLDER_KINSHIP = "titular"

# Folded label of rare member categories and outcomes.
OTHER_LOWER = "otros"
# Folded label of rare feature values.
OTHER_TITLE = "Otros"

CATEGORICAL_FEATURES = [
    "qPersonas", "qMascotas", "localidad", "nombrePlan",
    *PROFESSION_COLUMNS.values(),
    *KINSHIP_COLUMNS.values(),
]

NUMERIC_FEATURES = [
    "edad", "diaPagoCuota", "duracion", "promPercDesc",
    "gestionExitosa", "gestionNoEjecutada", "promedioEdadInscritos",
]

LABEL_ACTIVE = "Activo"
LABEL_INACTIVE = "Inactivo"

# Boosted-tree defaults of the churn model.
GBT_TREES = 300
GBT_DEPTH = 7
GBT_STEP = 0.1
GBT_ROW_SAMPLE = 0.8
GBT_FEATURE_SAMPLE = 0.9
# Partitions of the training rows. The trees' row samples depend on it, so it is fixed.
GBT_PARTITIONS = 4
# Smallest number of training rows in a tree node. It stands in for the default
# minimum child hessian weight (1.0) of second-order boosting under log-loss,
# where each row weighs p(1 - p): 4 rows near p = 0.5, about 20 once
# predictions reach 0.95. MLlib's own default of 1 row lets depth-7 trees
# memorise single rows.
GBT_MIN_LEAF_ROWS = 20

UNDERSAMPLE_SEED = 42
SPLIT_SEED = 100
TEST_SHARE = 0.30

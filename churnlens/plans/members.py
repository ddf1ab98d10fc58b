"""Household features from the covered-member workbook.

Members link to contracts by the holder's **name** (exact text; nulls never
match), so a holder with several plans or professions multiplies contract rows.
Professions and kinships are free text, normalised with the project's token
cleaning; categories held by too few distinct holders are folded into ``otros``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.text import clean_text, compact_label, recode, spanish_stop_words
from churnlens.operators.cleaning import below_caps, open_range
from churnlens.operators.joins import with_scalars
from churnlens.operators.pivots import count_pivot
from churnlens.plans.contracts import (
    CLEAN_ROWS_CTE, IMPUTED_ROWS_CTE, KEYS, clean_family_rows, imputed_fee_rows,
)
from churnlens.sources.tables import read_inscritos, read_programas

NAME = "NOMBRE_TOMADOR"
PROFESSION_RECODES = {"": config.OTHER_LOWER, "ninguna": config.OTHER_LOWER,
                      "identificada": config.OTHER_LOWER, "ama casa": "hogar"}


# --------------------------------------------------------------------------- frames

def normalized_members(members: DataFrame) -> DataFrame:
    """Member rows with normalised ``profesion`` and ``parentesco``."""
    profession = recode(clean_text(F.col("PROFESION_INSCRITO")), PROFESSION_RECODES, config.OTHER_LOWER)
    kinship = recode(clean_text(F.col("PARENTESCO")), {"": config.OTHER_LOWER}, config.OTHER_LOWER)
    return members.select(NAME, profession.alias("profesion"), kinship.alias("parentesco"),
                          "SUCURSAL_VENTA")


def category_holders(normalized: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct holders per (field, value), whether or not a row has a sales branch."""
    long = normalized.select(
        NAME,
        F.explode(F.array(
            F.struct(F.lit("profesion").alias("campo"), F.col("profesion").alias("valor")),
            F.struct(F.lit("parentesco").alias("campo"), F.col("parentesco").alias("valor")),
        )).alias("cv")).select("cv.campo", "cv.valor", NAME)
    counted = (F.approx_count_distinct(NAME, 0.01) if approximate else F.count_distinct(NAME))
    return long.groupBy("campo", "valor").agg(counted.alias("titulares"))


def member_rarity(normalized: DataFrame) -> DataFrame:
    """(field, value, holders, rare): professions rare under 1% and kinships under 3% of branch rows."""
    base = normalized.agg(F.count("SUCURSAL_VENTA").alias("_base"))
    share = F.when(F.col("campo") == "profesion", F.lit(config.PROFESSION_SHARE)) \
        .otherwise(F.lit(config.KINSHIP_SHARE))
    return with_scalars(category_holders(normalized), base).select(
        "campo", "valor", "titulares", (F.col("titulares") < F.col("_base") * share).alias("rara"))


def member_counts(members: DataFrame, field: str, columns: dict[str, str]) -> DataFrame:
    """Per holder name, member rows of each listed frequent value of ``field``."""
    normalized = normalized_members(members)
    frequent = member_rarity(normalized).where((F.col("campo") == field) & ~F.col("rara")) \
        .select(F.col("valor").alias(field))
    rows = normalized.where(F.col(NAME).isNotNull() & F.col("SUCURSAL_VENTA").isNotNull())
    marked = rows.join(frequent.withColumn("_frequent", F.lit(True)), field, "left")
    folded = marked.withColumn(field, F.when(F.col("_frequent"), F.col(field))
                               .otherwise(F.lit(config.OTHER_LOWER)))
    return count_pivot(folded, NAME, field, columns)


def profession_counts(members: DataFrame) -> DataFrame:
    return member_counts(members, "profesion", config.PROFESSION_COLUMNS)


def kinship_counts(members: DataFrame) -> DataFrame:
    return member_counts(members, "parentesco", config.KINSHIP_COLUMNS)


def with_member_counts(rows: DataFrame, counts: DataFrame, names: list[str]) -> DataFrame:
    """Left join per-holder counts by exact holder name; unmatched rows count 0."""
    joined = rows.join(counts.withColumnRenamed(NAME, "tomador"), "tomador", "left")
    return joined.fillna(0, names)


def with_member_mean_age(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``promedioEdadInscritos``: mean member age by holder name, else the holder's age."""
    ages = members.where(F.col(NAME).isNotNull()).groupBy(F.col(NAME).alias("tomador")) \
        .agg(F.avg("EDAD_INSCRITO").alias("_mean_age"))
    joined = rows.join(ages, "tomador", "left")
    return joined.withColumn("promedioEdadInscritos", F.coalesce("_mean_age", "edad")).drop("_mean_age")


def with_plan_profession(rows: DataFrame, members: DataFrame) -> DataFrame:
    """One row per contract row and distinct (plan, holder profession) of its holder name."""
    combos = members.select(F.col(NAME).alias("tomador"), F.col("PLAN_EXEQUIAL").alias("_plan"),
                            F.col("PROFESION_TOMADOR").alias("_profession")) \
        .where(F.col("tomador").isNotNull()).distinct()
    joined = rows.join(combos, "tomador", "left")
    return joined.withColumn("nom_plan", F.coalesce("_plan", F.lit(config.UNIDENTIFIED))) \
        .withColumn("profesion_tomador", F.coalesce("_profession", F.lit(config.UNIDENTIFIED))) \
        .drop("_plan", "_profession")


def with_known_holder_features(rows: DataFrame, members: DataFrame) -> DataFrame:
    """All member features of each contract row, through one join on the holder's name.

    Rows of an unknown holder (no name, or the placeholder that many share) get the defaults of a holder
    without members: the holder's own age, no plan or profession, and counts of 0.
    """
    named = members.where(F.col(NAME) != config.PLACEHOLDER_HOLDER)
    holders = named.groupBy(NAME).agg(F.avg("EDAD_INSCRITO").alias("_mean_age"))
    combos = named.select(NAME, F.col("PLAN_EXEQUIAL").alias("_plan"), F.col("PROFESION_TOMADOR").alias("_profession"))
    holders = (holders.join(combos.distinct(), NAME).join(profession_counts(members), NAME, "left")
               .join(kinship_counts(members), NAME, "left").withColumnRenamed(NAME, "_holder"))
    # Unknown holders match nothing; a key of their own spreads them over the partitions.
    name = F.when(F.col("tomador") != config.PLACEHOLDER_HOLDER, F.col("tomador"))
    key = F.coalesce(name, F.concat(F.lit("\u0000"), F.col("codigoPrograma").cast("string")))
    joined = rows.withColumn("_key", key).join(holders, F.col("_key") == F.col("_holder"), "left")
    return (joined.withColumn("promedioEdadInscritos", F.coalesce("_mean_age", "edad"))
            .withColumn("nom_plan", F.coalesce("_plan", F.lit(config.UNIDENTIFIED)))
            .withColumn("profesion_tomador", F.coalesce("_profession", F.lit(config.UNIDENTIFIED)))
            .fillna(0, [*config.PROFESSION_COLUMNS.values(), *config.KINSHIP_COLUMNS.values()])
            .drop("_key", "_holder", "_mean_age", "_plan", "_profession"))


def compact_labels() -> list:
    return [compact_label(F.col("nom_plan")).alias("nombrePlan"),
            compact_label(F.col("profesion_tomador"), "noIdentificada").alias("profesionTomador")]


def outlier_mask() -> Column:
    """Last fee strictly inside its bounds and fewer than two mothers, wives or husbands."""
    caps = {k: config.KINSHIP_CAP for k in ["madre", "esposa", "esposo"]}
    return open_range(F.col("valorUltimaCuota"), config.FEE_LOWER, config.FEE_UPPER) & below_caps(caps)


# ----------------------------------------------------------------------------- jobs

def clean_member_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member professions and kinships normalised with the token cleaning."""
    m = read_inscritos(spark, source_dir)
    return m.select(NAME, clean_text(F.col("PROFESION_INSCRITO")).alias("profesion_limpia"),
                    clean_text(F.col("PARENTESCO")).alias("parentesco_limpio"))


def normalized_member_professions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned professions mapped to categories; empty and unidentified values become otros."""
    return normalized_members(read_inscritos(spark, source_dir)).select(NAME, "profesion", "parentesco")


def rare_member_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Professions and kinships held by too few distinct holders."""
    return member_rarity(normalized_members(read_inscritos(spark, source_dir)))


def approx_holders_per_profession(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct holders per profession and kinship, estimated with HyperLogLog++ (1% error)."""
    members = read_inscritos(spark, source_dir).where(F.col("SUCURSAL_VENTA").isNotNull())
    return category_holders(normalized_members(members), approximate=True)


def profession_count_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per holder name, covered members in each required frequent profession."""
    return profession_counts(read_inscritos(spark, source_dir))


def kinship_count_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per holder name, covered members of each required frequent kinship."""
    return kinship_counts(read_inscritos(spark, source_dir))


def member_mean_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean covered-member age per contract row, falling back to the holder's age."""
    clean = clean_family_rows(read_programas(spark, source_dir))
    return with_member_mean_age(clean, read_inscritos(spark, source_dir)) \
        .select(*KEYS, "promedioEdadInscritos")


def holder_plan_profession(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract rows with each distinct plan and holder profession of their holder."""
    clean = clean_family_rows(read_programas(spark, source_dir))
    return with_plan_profession(clean, read_inscritos(spark, source_dir)) \
        .select(*KEYS, "nom_plan", "profesion_tomador")


def compact_plan_profession_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan names and holder professions as compact model labels."""
    clean = clean_family_rows(read_programas(spark, source_dir))
    rows = with_plan_profession(clean, read_inscritos(spark, source_dir))
    return rows.select(*KEYS, *compact_labels())


def household_outlier_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed rows without impossible last fees or two or more spouses or mothers."""
    rows = imputed_fee_rows(clean_family_rows(read_programas(spark, source_dir)))
    kin = kinship_counts(read_inscritos(spark, source_dir)).select(NAME, "madre", "esposa", "esposo")
    joined = with_member_counts(rows, kin, ["madre", "esposa", "esposo"])
    return joined.where(outlier_mask()).select(*KEYS, "valorUltimaCuota")


def holder_name_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holder names whose member rows carry several plan/profession pairs, and the extra rows."""
    members = read_inscritos(spark, source_dir)
    combos = (members.where(F.col(NAME).isNotNull())
              .select(NAME, "PLAN_EXEQUIAL", "PROFESION_TOMADOR").distinct()
              .groupBy(NAME).agg(F.count(F.lit(1)).alias("combinaciones"))
              .where(F.col("combinaciones") > 1))
    contracts = clean_family_rows(read_programas(spark, source_dir)) \
        .groupBy(F.col("tomador").alias(NAME)).agg(F.count(F.lit(1)).alias("contratos"))
    report = combos.join(contracts, NAME, "left").fillna(0, ["contratos"])
    return report.select(NAME, "combinaciones", "contratos",
                         (F.col("contratos") * (F.col("combinaciones") - 1)).alias("filas_extra"))


# ------------------------------------------------------------ reference SQL (DuckDB)

def clean_text_sql(col: str) -> str:
    """DuckDB expression of the token cleaning (Unicode classes spelled out for RE2)."""
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in spanish_stop_words())
    return (
        "translate(array_to_string(list_filter(list_transform(string_split(replace(regexp_replace("
        f"lower({col}), '[^\\p{{L}}\\p{{N}}_\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]', '', 'g'), chr(10), ''), ' '), "
        "lambda t: regexp_replace(t, '^_+|_+$', '', 'g')), "
        f"lambda t: length(t) > 0 AND NOT regexp_matches(t, '\\p{{Nd}}') AND NOT list_contains([{stop}], t)), "
        "' '), 'áéíóú', 'aeiou')"
    )


def _recode_profession_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR {col} IN ('', 'ninguna', 'identificada') THEN 'otros' "
            f"WHEN {col} = 'ama casa' THEN 'hogar' ELSE {col} END")


MEMBERS_CTE = f"""
cleaned AS (
  SELECT NOMBRE_TOMADOR, SUCURSAL_VENTA, {clean_text_sql('PROFESION_INSCRITO')} AS profesion_limpia,
         {clean_text_sql('PARENTESCO')} AS parentesco_limpio
  FROM inscritos),
normalized AS (
  SELECT NOMBRE_TOMADOR, SUCURSAL_VENTA, {_recode_profession_sql('profesion_limpia')} AS profesion,
         CASE WHEN parentesco_limpio IS NULL OR parentesco_limpio = '' THEN 'otros'
              ELSE parentesco_limpio END AS parentesco
  FROM cleaned),
member_long AS (
  SELECT 'profesion' AS campo, profesion AS valor, NOMBRE_TOMADOR, SUCURSAL_VENTA FROM normalized
  UNION ALL
  SELECT 'parentesco', parentesco, NOMBRE_TOMADOR, SUCURSAL_VENTA FROM normalized),
member_rarity AS (
  SELECT campo, valor,
         count(DISTINCT NOMBRE_TOMADOR) AS titulares,
         count(DISTINCT NOMBRE_TOMADOR)
           < (SELECT count(SUCURSAL_VENTA) FROM inscritos)
             * CASE campo WHEN 'profesion' THEN {config.PROFESSION_SHARE} ELSE {config.KINSHIP_SHARE} END
           AS rara
  FROM member_long GROUP BY 1, 2),
counted_members AS (
  SELECT n.NOMBRE_TOMADOR,
         CASE WHEN p.rara = false THEN n.profesion ELSE 'otros' END AS profesion,
         CASE WHEN k.rara = false THEN n.parentesco ELSE 'otros' END AS parentesco
  FROM normalized n
  LEFT JOIN member_rarity p ON p.campo = 'profesion' AND p.valor = n.profesion
  LEFT JOIN member_rarity k ON k.campo = 'parentesco' AND k.valor = n.parentesco
  WHERE n.NOMBRE_TOMADOR IS NOT NULL AND n.SUCURSAL_VENTA IS NOT NULL),
profession_pivot AS (
  SELECT NOMBRE_TOMADOR, {", ".join(f"count_if(profesion = '{v}') AS {n}" for v, n in config.PROFESSION_COLUMNS.items())}
  FROM counted_members GROUP BY 1),
kinship_pivot AS (
  SELECT NOMBRE_TOMADOR, {", ".join(f"count_if(parentesco = '{v}') AS {n}" for v, n in config.KINSHIP_COLUMNS.items())}
  FROM counted_members GROUP BY 1)"""

CLEAN_MEMBER_TEXT_SQL = f"WITH {MEMBERS_CTE} SELECT NOMBRE_TOMADOR, profesion_limpia, parentesco_limpio FROM cleaned"

NORMALIZED_MEMBER_PROFESSIONS_SQL = f"WITH {MEMBERS_CTE} SELECT NOMBRE_TOMADOR, profesion, parentesco FROM normalized"

RARE_MEMBER_CATEGORIES_SQL = f"WITH {MEMBERS_CTE} SELECT * FROM member_rarity"

PROFESSION_COUNT_PIVOT_SQL = f"WITH {MEMBERS_CTE} SELECT * FROM profession_pivot"

KINSHIP_COUNT_PIVOT_SQL = f"WITH {MEMBERS_CTE} SELECT * FROM kinship_pivot"

MEMBER_MEAN_AGE_SQL = f"""WITH {CLEAN_ROWS_CTE},
ages AS (SELECT NOMBRE_TOMADOR, avg(EDAD_INSCRITO) AS a FROM inscritos
         WHERE NOMBRE_TOMADOR IS NOT NULL GROUP BY 1)
SELECT c.codigoPrograma, c.EstadoActual, coalesce(a.a, c.edad) AS promedioEdadInscritos
FROM clean c LEFT JOIN ages a ON a.NOMBRE_TOMADOR = c.tomador"""

PLAN_PROFESSION_CTE = """,
combos AS (SELECT DISTINCT NOMBRE_TOMADOR, PLAN_EXEQUIAL, PROFESION_TOMADOR FROM inscritos
           WHERE NOMBRE_TOMADOR IS NOT NULL),
plan_rows AS (
  SELECT c.*, coalesce(m.PLAN_EXEQUIAL, 'No Identificada') AS nom_plan,
         coalesce(m.PROFESION_TOMADOR, 'No Identificada') AS profesion_tomador
  FROM clean c LEFT JOIN combos m ON m.NOMBRE_TOMADOR = c.tomador)"""

HOLDER_PLAN_PROFESSION_SQL = f"""WITH {CLEAN_ROWS_CTE}{PLAN_PROFESSION_CTE}
SELECT codigoPrograma, EstadoActual, nom_plan, profesion_tomador FROM plan_rows"""


def compact_label_sql(col: str, empty_label: str | None = None) -> str:
    inner = f"replace(replace({clean_text_sql(col)}, ' ', ''), 'identificada', 'noIdentificado')"
    if empty_label is None:
        return inner
    return f"CASE WHEN {inner} = '' THEN '{empty_label}' ELSE {inner} END"


COMPACT_PLAN_PROFESSION_LABELS_SQL = f"""WITH {CLEAN_ROWS_CTE}{PLAN_PROFESSION_CTE}
SELECT codigoPrograma, EstadoActual, {compact_label_sql('nom_plan')} AS nombrePlan,
       {compact_label_sql('profesion_tomador', 'noIdentificada')} AS profesionTomador
FROM plan_rows"""

HOUSEHOLD_OUTLIER_FILTER_SQL = f"""WITH {IMPUTED_ROWS_CTE}, {MEMBERS_CTE}
SELECT i.codigoPrograma, i.EstadoActual, i.valorUltimaCuota
FROM imputed i LEFT JOIN kinship_pivot k ON k.NOMBRE_TOMADOR = i.tomador
WHERE i.valorUltimaCuota > {config.FEE_LOWER} AND i.valorUltimaCuota < {config.FEE_UPPER}
  AND coalesce(k.madre, 0) < 2 AND coalesce(k.esposa, 0) < 2 AND coalesce(k.esposo, 0) < 2"""

HOLDER_NAME_FANOUT_REPORT_SQL = f"""WITH {CLEAN_ROWS_CTE},
combos AS (
  SELECT NOMBRE_TOMADOR, count(*) AS combinaciones FROM (
    SELECT DISTINCT NOMBRE_TOMADOR, PLAN_EXEQUIAL, PROFESION_TOMADOR FROM inscritos
    WHERE NOMBRE_TOMADOR IS NOT NULL) GROUP BY 1 HAVING count(*) > 1),
per_name AS (SELECT tomador, count(*) AS n FROM clean GROUP BY 1)
SELECT c.NOMBRE_TOMADOR, c.combinaciones, coalesce(p.n, 0) AS contratos,
       coalesce(p.n, 0) * (c.combinaciones - 1) AS filas_extra
FROM combos c LEFT JOIN per_name p ON p.tomador = c.NOMBRE_TOMADOR"""

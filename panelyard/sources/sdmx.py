"""SDMX-JSON cubes -> observation rows.

A cube body holds ``data.dataSets[0].observations``, a map from keys
``"i:j:...:t"`` to value arrays, and ``data.structures[0].dimensions
.observation``, the code list of each dimension. Each key part indexes the
code list of the dimension at its position; the value is element 0.

Decoding is built-in expressions only: ``try_variant_get`` to typed parts,
``explode`` of the observation map, ``split`` of the key and ``get`` into the
code lists. One response is parsed by one task; parallelism comes from many
responses.

The decoders resolve the area and time indexes -- each must be a
non-negative integer inside its code list, else the key is skipped -- and
skip keys whose first value is null and keys of unlisted areas. A label
index that is out of range gives a missing label (``unknown`` or
``ptr_other``); in health-account cubes any index that does not fit skips the
key. A response in which a kept row has a period that is not a whole year
(``2019-Q3``) is unusable as a whole; a value that is not a number is null. ``flatten_cubes`` reports every key, valid when every index is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyard.functions.numbers import is_whole_year_text, lenient_number
from panelyard.functions.text import strip_edges
from panelyard.operators.joins import bounded_broadcast, allow_list
from panelyard.sources.payloads import ok_responses, with_documents

OBSERVATIONS = "map<string, array<string>>"
DIMENSIONS = "array<struct<id: string, values: array<struct<id: string>>>>"

AREA, TIME = "REF_AREA", "TIME_PERIOD"
BODY_WEIGHT_LABELS = ("MSRD", "SR")
TAX_RATE_LABELS = ("AW67", "_Z")
INDEX_PATTERN = r"^[0-9]+$"


def parse_cubes(payloads: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Per payload: ``observations`` map and ``dims`` list; ``parsed`` when both exist."""
    p = with_documents(payloads)
    obs = F.try_variant_get("doc", "$.data.dataSets[0].observations", OBSERVATIONS)
    dims = F.try_variant_get("doc", "$.data.structures[0].dimensions.observation", DIMENSIONS)
    out = p.select(*carry, obs.alias("observations"), dims.alias("dims"))
    return out.withColumn("parsed", F.col("observations").isNotNull() & F.col("dims").isNotNull())


def parsed_only(cubes: DataFrame) -> DataFrame:
    """Cubes that parsed, selected through a one-element explode.

    A plain filter on ``parsed`` would be pushed below the parse (and below
    any repartition that spreads it), running ``from_json`` twice.
    """
    flag = F.explode(F.when(F.col("parsed"), F.array(F.lit(True)))).alias("_parsed_row")
    return cubes.select("*", flag).drop("_parsed_row")


def dim_position(dims: Column, dim_id: str) -> Column:
    """0-based position of the dimension with this id, or -1."""
    return F.array_position(F.transform(dims, lambda d: d.getField("id")), F.lit(dim_id)).cast("int") - 1


def _codes(d: Column) -> Column:
    return F.transform(d.getField("values"), lambda v: v.getField("id"))


def label_position(dims: Column, labels: Sequence[str], *, prefer_both: bool, last: bool) -> Column:
    """Position of the label dimension among dimensions other than area and time, or -1.

    ``last``: the last dimension holding any label (body weight).
    ``prefer_both``: the first holding all labels, else the first holding any (tax rate).
    """
    def other(d):
        return (d.getField("id") != F.lit(AREA)) & (d.getField("id") != F.lit(TIME))

    def holds_any(d):
        return F.arrays_overlap(_codes(d), F.array(*[F.lit(x) for x in labels]))

    def holds_all(d):
        cond = F.lit(True)
        for x in labels:
            cond = cond & F.array_contains(_codes(d), F.lit(x))
        return cond

    big = F.lit(2 ** 30)
    if last:
        marks = F.transform(dims, lambda d, i: F.when(other(d) & F.coalesce(holds_any(d), F.lit(False)), i).otherwise(-1))
        return F.coalesce(F.array_max(marks), F.lit(-1))
    any_first = F.array_min(F.transform(dims, lambda d, i: F.when(other(d) & F.coalesce(holds_any(d), F.lit(False)), i).otherwise(big)))
    if not prefer_both:
        return F.when(any_first < big, any_first).otherwise(-1)
    both_first = F.array_min(F.transform(dims, lambda d, i: F.when(other(d) & F.coalesce(holds_all(d), F.lit(False)), i).otherwise(big)))
    pos = F.when(both_first < big, both_first).when(any_first < big, any_first)
    return F.coalesce(pos, F.lit(-1))


def explode_observations(cubes: DataFrame, carry: Sequence[str], keep: Sequence[str] = (),
                         when: Column | None = None) -> DataFrame:
    """One row per observation key: ``obs_key``, ``parts``, ``value_text``, ``valid``.

    ``keep`` are per-cube columns carried along (positions, never code lists
    when avoidable). Cubes that did not parse, or fail ``when``, explode to
    nothing; the test sits inside the explode so that it is evaluated after
    the parse instead of being pushed below it.
    """
    cond = F.col("parsed") if when is None else (F.col("parsed") & when)
    rows = cubes.select(*carry, *keep, "dims",
                        F.explode(F.when(cond, F.col("observations"))).alias("obs_key", "_vals"))
    parts = F.split(F.col("obs_key"), ":")
    valid = (F.size(parts) == F.size("dims")) & F.forall(
        F.zip_with(parts, F.col("dims"), lambda p, d: p.rlike(INDEX_PATTERN) & (p.try_cast("long") < F.size(d.getField("values")))),
        lambda ok: F.coalesce(ok, F.lit(False)),
    )
    return rows.select(*carry, *keep, "dims", "obs_key", parts.alias("parts"),
                       F.get(F.col("_vals"), 0).alias("value_text"), valid.alias("valid"))


def flatten_cubes(payloads: DataFrame) -> DataFrame:
    """``payload_id, obs_key, codes, value, valid`` for every key of parsable SDMX cubes."""
    cubes = parse_cubes(payloads.where(F.col("source") == F.lit("sdmx")), ["payload_id"])
    rows = explode_observations(cubes, ["payload_id"])
    codes = F.map_from_arrays(
        F.transform("dims", lambda d: d.getField("id")),
        F.zip_with(F.col("parts"), F.col("dims"), lambda p, d: F.get(d.getField("values"), p.try_cast("int")).getField("id")),
    )
    ids = F.transform("dims", lambda d: d.getField("id"))
    # A map needs distinct, non-null keys: a cube with repeated or missing dimension ids keeps
    # its validity flag but gets no code map, instead of failing the job.
    mappable = (F.size(F.array_distinct(ids)) == F.size(ids)) & F.forall(ids, lambda i: i.isNotNull())
    return rows.select("payload_id", "obs_key", F.when(F.col("valid") & mappable, codes).alias("codes"),
                       lenient_number(F.col("value_text")).alias("value"), "valid")


def index_ok(dims: Column, dim_pos: Column, part: Column) -> Column:
    """True when ``part`` is a non-negative integer inside the code list of dimension ``dim_pos``."""
    values = F.get(dims, dim_pos).getField("values")
    ok = (dim_pos >= 0) & part.rlike(INDEX_PATTERN) & (part.try_cast("long") < F.size(values))
    return F.coalesce(ok, F.lit(False))


def code_for(dims: Column, dim_pos: Column, part: Column) -> Column:
    """The code that ``part`` indexes in dimension ``dim_pos`` (null when the index is not valid)."""
    values = F.get(dims, dim_pos).getField("values")
    return F.when(index_ok(dims, dim_pos, part), F.get(values, part.try_cast("int")).getField("id"))


def _kept_rows(cubes: DataFrame, carry: Sequence[str], countries: DataFrame, *, area_dim: Column, time_dim: Column,
               area_part, time_part, label_dim: Column | None = None,
               label_must_parse: bool | Column = False, all_must_fit: bool | Column = False) -> DataFrame:
    """Observations with valid area and time indexes and a value, for listed areas.

    ``area_part`` and ``time_part`` pick the key part (a function of the
    split key) that indexes the area and time dimensions. A label index that
    is out of range gives a missing label; with ``label_must_parse`` a label
    index that is not an integer skips the key. With ``all_must_fit`` any
    index that does not fit its code list does so.
    """
    keep = ["_area_dim", "_time_dim"] + (["_label_dim"] if label_dim is not None else [])
    c = cubes.withColumn("_area_dim", area_dim).withColumn("_time_dim", time_dim)
    if label_dim is not None:
        c = c.withColumn("_label_dim", label_dim)
    rows = explode_observations(c, carry, keep, when=(F.col("_area_dim") >= 0) & (F.col("_time_dim") >= 0)).where(
        F.col("value_text").isNotNull())
    dims, parts = F.col("dims"), F.col("parts")
    a_part, t_part = area_part(parts), time_part(parts)
    cond = index_ok(dims, F.col("_area_dim"), a_part) & index_ok(dims, F.col("_time_dim"), t_part)
    cond = cond & (F.col("valid") | ~(all_must_fit if isinstance(all_must_fit, Column) else F.lit(all_must_fit)))
    label = F.lit(None).cast("string")
    if label_dim is not None:
        l_part = F.get(parts, F.col("_label_dim"))
        label = code_for(dims, F.col("_label_dim"), l_part)
        must = label_must_parse if isinstance(label_must_parse, Column) else F.lit(bool(label_must_parse))
        parses = F.coalesce(l_part.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.lit(False))
        cond = cond & (~must | (F.col("_label_dim") < 0) | parses)
    resolved = rows.where(cond).select(
        *carry,
        code_for(dims, F.col("_area_dim"), a_part).alias("area"),
        code_for(dims, F.col("_time_dim"), t_part).alias("period"),
        label.alias("label"),
        F.col("value_text"),
    )
    kept = allow_list(resolved, "area", countries, name_col="country")
    value = lenient_number(F.col("value_text"))
    bad = ~F.coalesce(is_whole_year_text(F.col("period")), F.lit(False)) 
    return kept.select(*carry, "country", F.when(~bad, strip_edges(F.col("period")).try_cast("int")).alias("year"),
                       "label", value.alias("value"), bad.alias("bad"))


def _usable_only(rows: DataFrame, response: str = "payload_id") -> DataFrame:
    """Drop every row of a response that holds a bad kept row."""
    bad = rows.where("bad").select(response).distinct().checkpoint()
    return rows.join(bounded_broadcast(bad), on=response, how="left_anti").drop("bad")


# -- one pass over every cube --------------------------------------------------

ROW_CARRY = ("payload_id", "run_id", "dataset", "indicator", "candidate_rank", "fetched_at")
DATASETS = ("sha", "body_weight", "ptr")


def observation_rows(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Kept rows of every parsable 200 SDMX response, all three datasets in one parse.

    Health accounts take the area from the first key part and the time from
    the last; body-weight and tax-rate cubes take both at the positions of
    their dimensions and carry their label code. Each row has ``bad`` set
    when it makes its response unusable.
    """
    src = ok_responses(payloads.where((F.col("source") == "sdmx") & F.col("dataset").isin(*DATASETS)))
    cubes = parse_cubes(src, ROW_CARRY)
    dims, ds = F.col("dims"), F.col("dataset")
    label = (
        F.when(ds == "body_weight", label_position(dims, BODY_WEIGHT_LABELS, prefer_both=False, last=True))
        .when(ds == "ptr", label_position(dims, TAX_RATE_LABELS, prefer_both=True, last=False))
        .otherwise(F.lit(-1))
    )
    return _kept_rows(
        cubes, ROW_CARRY, countries,
        area_dim=dim_position(dims, AREA), time_dim=dim_position(dims, TIME),
        area_part=lambda parts: F.when(ds == "sha", F.get(parts, 0)).otherwise(F.get(parts, F.col("_area_dim"))),
        time_part=lambda parts: F.when(ds == "sha", F.get(parts, F.size(parts) - 1)).otherwise(F.get(parts, F.col("_time_dim"))),
        label_dim=label, label_must_parse=(ds == "body_weight"), all_must_fit=(ds == "sha"),
    )


def materialized_rows(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """``observation_rows`` parsed once and checkpointed, for jobs that read them several times."""
    return observation_rows(payloads, countries).checkpoint()


# -- health accounts ---------------------------------------------------------

HA_CARRY = ("payload_id", "run_id", "indicator", "candidate_rank", "fetched_at")


def health_account_rows(payloads: DataFrame, countries: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Kept rows of every parsable 200 health-account response, with ``bad`` flags.

    Area is the first key part and time the last; both dimensions must exist
    by id. ``rows`` are precomputed ``observation_rows``.
    """
    if rows is None:
        sha = payloads.where((F.col("source") == "sdmx") & (F.col("dataset") == "sha"))
        rows = observation_rows(sha, countries)
    return rows.where(F.col("dataset") == "sha").drop("dataset", "label")


def response_summary(rows: DataFrame) -> DataFrame:
    """Per health-account response: kept rows and whether it is usable."""
    return rows.groupBy(*HA_CARRY[:4]).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("bad").cast("int")).alias("_bad"),
    ).select(*HA_CARRY[:4], "rows", (F.col("_bad") == 0).alias("usable"))


def chosen_ranks(summary: DataFrame) -> DataFrame:
    """Per ``run_id, indicator``: the smallest rank with a usable response holding rows."""
    return summary.where(F.col("usable") & (F.col("rows") > 0)).groupBy("run_id", "indicator").agg(
        F.min("candidate_rank").alias("chosen_rank"))


def decode_health_accounts(payloads: DataFrame, countries: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Rows of the usable responses at the chosen rank of each run and indicator."""
    rows = health_account_rows(payloads, countries, rows)
    summary = response_summary(rows).checkpoint()
    chosen = chosen_ranks(summary)
    winners = summary.where("usable").join(chosen, on=["run_id", "indicator"]).where(
        F.col("candidate_rank") == F.col("chosen_rank")).select("payload_id")
    out = rows.join(bounded_broadcast(winners), on="payload_id", how="left_semi").where(~F.col("bad"))
    return out.select("payload_id", "run_id", "indicator", "candidate_rank", "country", "year", "value", "fetched_at")


def candidate_report(payloads: DataFrame, countries: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per run and indicator with a health-account response: which rank won and why others failed.

    A rank is usable when one of its responses is usable with rows, else
    empty when one parsed, else failed (HTTP error, timeout, bad JSON).
    """
    sha = payloads.where((F.col("source") == "sdmx") & (F.col("dataset") == "sha"))
    parsed = parsed_only(parse_cubes(ok_responses(sha), ["payload_id"])).select("payload_id", F.lit(True).alias("_parsed"))
    summary = response_summary(health_account_rows(payloads, countries, rows)).select(
        "payload_id", "rows", "usable")
    resp = (
        sha.select("payload_id", "run_id", "indicator", "candidate_rank")
        .join(parsed, "payload_id", "left").join(summary, "payload_id", "left")
    )
    state = (
        F.when(F.col("usable") & (F.col("rows") > 0), F.lit(2))
        .when(F.col("_parsed"), F.lit(1)).otherwise(F.lit(0))
    )
    ranks = resp.groupBy("run_id", "indicator", "candidate_rank").agg(
        F.max(state).alias("state"),
        F.sum(F.when(F.col("usable") & (F.col("rows") > 0), F.col("rows"))).alias("rows"),
    )
    chosen = F.min(F.when(F.col("state") == 2, F.col("candidate_rank")))
    out = ranks.groupBy("run_id", "indicator").agg(
        chosen.alias("chosen_rank"),
        F.countDistinct("candidate_rank").cast("int").alias("candidates"),
        F.count(F.when(F.col("state") == 0, 1)).cast("int").alias("failed"),
        F.count(F.when(F.col("state") == 1, 1)).cast("int").alias("empty"),
        F.min_by(F.col("rows"), F.when(F.col("state") == 2, F.col("candidate_rank"))).alias("rows"),
    )
    return out.select("run_id", "indicator", F.col("chosen_rank").cast("int"), "candidates", "failed", "empty",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def fallback_rounds(payloads: DataFrame, countries: DataFrame) -> tuple[DataFrame, int]:
    """Resolve fallbacks round by round: rank r is consulted only for unresolved pairs.

    Returns the rows (equal to ``decode_health_accounts``) and the number of
    rounds run. The resolved pairs of each round are checkpointed, so the
    lineage stays one round deep; the loop runs once per candidate rank.
    """
    sha = payloads.where((F.col("source") == "sdmx") & (F.col("dataset") == "sha"))
    ranks = [r["candidate_rank"] for r in sha.select("candidate_rank").distinct().orderBy("candidate_rank").collect()]
    pairs = sha.select("run_id", "indicator").distinct().checkpoint()
    resolved = None
    results = []
    rounds = 0
    for r in ranks:
        open_pairs = pairs if resolved is None else pairs.join(resolved, ["run_id", "indicator"], "left_anti")
        if len(open_pairs.limit(1).collect()) == 0:
            break
        rounds += 1
        batch = sha.where(F.col("candidate_rank") == F.lit(r)).join(open_pairs, ["run_id", "indicator"], "left_semi")
        rows = health_account_rows(batch, countries)
        summary = response_summary(rows).checkpoint()
        good = summary.where(F.col("usable") & (F.col("rows") > 0))
        taken = rows.join(bounded_broadcast(good.select("payload_id")), "payload_id", "left_semi").where(~F.col("bad"))
        results.append(taken.select("run_id", "indicator", "candidate_rank", "country", "year", "value"))
        new = good.select("run_id", "indicator").distinct()
        resolved = (new if resolved is None else resolved.unionByName(new)).checkpoint()
    if not results:
        empty = decode_health_accounts(payloads.limit(0), countries)
        return empty.select("run_id", "indicator", "candidate_rank", "country", "year", "value"), 0
    out = results[0]
    for x in results[1:]:
        out = out.unionByName(x)
    return out, rounds


# -- body weight and tax rate --------------------------------------------------

def body_weight_label(code: Column) -> Column:
    """Indicator for a body-weight label code."""
    kind = (
        F.when(code == F.lit("MSRD"), F.lit("measured"))
        .when(code == F.lit("SR"), F.lit("self_reported"))
        .when(code.isNotNull(), F.lower(code))
        .otherwise(F.lit("unknown"))
    )
    return F.concat(F.lit("obesity_or_overweight_population_"), kind)


def tax_rate_label(code: Column) -> Column:
    """Indicator for a tax-rate label code."""
    return (
        F.when(code == F.lit("AW67"), F.lit("ptr_aw67"))
        .when(code == F.lit("_Z"), F.lit("ptr_total"))
        .otherwise(F.lit("ptr_other"))
    )


def _decode_labelled(payloads: DataFrame, countries: DataFrame, dataset: str, rows: DataFrame | None) -> DataFrame:
    if rows is None:
        rows = observation_rows(payloads.where(F.col("dataset") == dataset), countries)
    naming = body_weight_label if dataset == "body_weight" else tax_rate_label
    kept = _usable_only(rows.where(F.col("dataset") == dataset))
    return kept.select("payload_id", "run_id", "fetched_at", "country", "year",
                       naming(F.col("label")).alias("indicator"), "value")


def decode_body_weight(payloads: DataFrame, countries: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Measured, self-reported and other obesity-or-overweight series."""
    return _decode_labelled(payloads, countries, "body_weight", rows)


def decode_tax_rate(payloads: DataFrame, countries: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``ptr_aw67``, ``ptr_total`` and ``ptr_other`` series."""
    return _decode_labelled(payloads, countries, "ptr", rows)


def label_dimensions(payloads: DataFrame) -> DataFrame:
    """``payload_id, dataset, label_dimension`` for parsable body-weight and tax-rate cubes."""
    src = payloads.where((F.col("source") == "sdmx") & F.col("dataset").isin("body_weight", "ptr"))
    cubes = parsed_only(parse_cubes(src, ["payload_id", "dataset"]))
    pos = F.when(F.col("dataset") == "body_weight",
                 label_position(F.col("dims"), BODY_WEIGHT_LABELS, prefer_both=False, last=True)).otherwise(
                 label_position(F.col("dims"), TAX_RATE_LABELS, prefer_both=True, last=False))
    return cubes.select("payload_id", "dataset", F.when(pos >= 0, F.get(F.col("dims"), pos).getField("id")).alias("label_dimension"))

"""Dry-run validation checks on a raw feed. Each check parses every line once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from starsieve.functions.json_values import as_members, is_missing
from starsieve.functions.measures import total
from starsieve.operators.validation import (
    DOC,
    ERROR,
    RAW,
    check_fields,
    block_filter_pushdown,
    first_error,
    json_objects,
    parse_json_records,
    get_rejected_rows,
    typed_columns,
    validate,
)
from starsieve.rules import BATCH_RULES, STREAM_RULES, Rules
from starsieve.schema import Schema
from starsieve.sources.storage import materialize


def load_reconciliation(
    lines: DataFrame, schema: Schema, stored: DataFrame, key: str
) -> DataFrame:
    """Count total, valid, rejected and already stored lines, and distinct ids, per ``source_file``.

    ``key`` is the name of the id column in both the schema and the ``stored`` table.
    """
    is_valid = isnull(ERROR)
    per_id = (
        validate(lines, "line", schema, keep=["source_file"])
        .groupBy("source_file", when(is_valid, col(key)).alias(key))
        .agg(count("*").alias("n_lines"), count_if(is_valid).alias("n_valid"))
    )
    stored_ids = stored.select(key).distinct().withColumn("stored", lit(True))
    n_rejected = total("n_lines") - total("n_valid")
    return (
        per_id.join(stored_ids, key, "left")
        .groupBy("source_file")
        .agg(
            total("n_lines").alias("n_lines"),
            total("n_valid").alias("n_valid"),
            n_rejected.alias("n_rejected"),
            (n_rejected / total("n_lines")).alias("reject_share"),
            count(key).alias("n_ids"),
            total(when(col("stored"), col("n_valid"))).alias("n_already_stored"),
        )
    )


def rule_set_comparison(lines: DataFrame, schema: Schema) -> DataFrame:
    """Count lines per combination of batch and stream validation results.

    ``n_different`` counts the lines that both rule sets accept but convert differently.
    """
    docs = parse_json_records(lines, "line")
    result_columns = []
    typed_rows = []
    for name, rules in (("batch", BATCH_RULES), ("stream", STREAM_RULES)):
        docs = check_fields(docs, schema, rules, name)
        error = first_error(schema, name)
        result_columns.append(
            coalesce(error["error_code"], lit("VALID")).alias(f"{name}_code")
        )
        result_columns.append(error["field_path"].alias(f"{name}_path"))
        typed_rows.append(struct(*typed_columns(schema, name)))
    both_valid = isnull(first_error(schema, "batch")) & isnull(
        first_error(schema, "stream")
    )
    return docs.groupBy(*result_columns).agg(
        count("*").alias("n_lines"),
        count_if(both_valid & ~equal_null(*typed_rows)).alias("n_different"),
    )


def schema_change_impact(
    lines: DataFrame, old_schema: Schema, new_schema: Schema, rules: Rules = BATCH_RULES
) -> DataFrame:
    """Return lines accepted by only one of two schemas, with the other's rejection reason."""
    docs = parse_json_records(lines, "line")
    validated = check_fields(
        check_fields(docs, old_schema, rules, "old"), new_schema, rules, "new"
    )
    results = validated.select(
        "line_id",
        first_error(old_schema, "old").alias("old"),
        first_error(new_schema, "new").alias("new"),
    )
    error = coalesce("old", "new")
    return (
        block_filter_pushdown(results)
        .filter(isnull("old") != isnull("new"))
        .select(
            "line_id",
            when(isnull("old"), "newly_rejected")
            .otherwise("newly_accepted")
            .alias("change"),
            error["error_code"].alias("error_code"),
            error["field_path"].alias("field_path"),
        )
    )


def all_field_violations(
    lines: DataFrame, schema: Schema, rules: Rules = BATCH_RULES
) -> DataFrame:
    """Count lines where each top-level field is null, invalid, the only failure, or the first.

    ``n_only`` is the number of lines that would become valid if just this field were fixed upstream.
    """
    validated = check_fields(json_objects(lines, "line"), schema, rules, "checks")
    checks = col("checks")
    members = col("members")
    flags = validated.withColumn("members", as_members(col(DOC), schema.names)).select(
        array(*(is_missing(members[name]) for name in schema.names)).alias("missing"),
        array(*(isnotnull(checks[name]["failure"]) for name in schema.names)).alias(
            "failed"
        ),
    )
    pattern_counts = flags.groupBy("missing", "failed").count()
    # A zero-count placeholder ensures every field gets a row, even for an empty feed.
    placeholder = lines.sparkSession.range(1).select(lit(0).alias("count"))
    position = col("position")
    is_invalid = col("failed")[position]
    conditions = {
        "n_null": col("missing")[position],
        "n_failed": is_invalid,
        "n_only": is_invalid & (array_size(array_remove("failed", False)) == 1),
        "n_first": array_position("failed", True) == position + 1,
    }
    return (
        pattern_counts.unionByName(placeholder, allowMissingColumns=True)
        .select("*", posexplode(lit(schema.names)).alias("position", "field"))
        .groupBy("field")
        .agg(
            *(
                total(when(cond, col("count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def sample_rejects(
    lines: DataFrame,
    schema: Schema,
    size: int = 5,
    seed: int = 7,
    rules: Rules = BATCH_RULES,
) -> DataFrame:
    """Sample up to ``size`` lines per rejection cause, with the exact reject count for that cause.

    Sampling uses a seeded hash of ``line_id``, so the result is independent of partitioning.
    """
    rejected = get_rejected_rows(validate(lines, "line", schema, rules, ["line_id"]))
    cause = struct(f"{ERROR}.error_code", f"{ERROR}.field_path").alias("cause")
    rejects = materialize(
        rejected.select("line_id", col(RAW).alias("line"), cause), "rejects"
    )
    sample_window = Window.partitionBy("cause").orderBy(
        xxhash64(lit(seed), "line_id"), "line_id"
    )
    sampled = rejects.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    reject_counts = rejects.groupBy("cause").agg(count("*").alias("n_rejects"))
    return sampled.join(reject_counts, "cause").select(
        "line_id", "line", "cause.*", "n_rejects"
    )

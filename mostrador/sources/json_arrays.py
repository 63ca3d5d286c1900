"""Reader for JSON files that each contain one array of objects. All values are read as strings.

Spark reads a multi-line JSON file in a single task. This module instead reads every file, regardless
of size and layout, as text delimited by closing braces, which makes it splittable like a CSV file.
Each part is then one object preceded by a bracket or a comma, and the last is the closing bracket. A
file produces rows only if all its parts follow this structure.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.text import snake_case
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.ordering import running_totals
from mostrador.sources.hidden import prepare_input_paths
from mostrador.sources.scratch import Scratch

PART_DELIMITER = "}"

# Each field becomes a column. More distinct names than this suggest the keys are data, so the read fails.
MAX_FIELDS = 10_000

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity"
_NEXT_NUMBER = (
    rf'\G((?:[^":]++|{_STRING}|:(?!{_SPACE}(?:{_NUMBER})))*+:{_SPACE})({_NUMBER})'
)
_BYTE_ORDER_MARK_SIZE = 3


def to_text_parts(df: DataFrame) -> DataFrame:
    """Select each text reader ``value`` with its source ``file``, file ``size``, ``split`` offset and ``position``."""
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )


def _parse_object(text: Column, **options: str) -> Column:
    """Parse a JSON object into a map, or null if invalid. Numbers are quoted first, so ``1.50`` stays ``1.50``."""
    wrapped = F.concat(
        F.lit('{"fields":'), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), F.lit("}")
    )
    options |= {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
    parsed = F.from_json(wrapped, "fields map<string,string>, corrupt string", options)
    # The one-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return F.transform(
        F.array(parsed),
        lambda result: F.when(result["corrupt"].isNull(), result["fields"]),
    )[0]


def _quote_nested(text: Column) -> Column:
    """Convert the nested arrays and objects of a valid JSON object to strings holding their raw text."""

    def append_token(acc: Column, token: Column) -> Column:
        depth_before = acc["depth"]
        depth_after = (
            depth_before
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        output_token = (
            F.when(
                (depth_before == 1) & (depth_after == 2), F.concat(F.lit('"'), token)
            )
            .when((depth_before == 2) & (depth_after == 1), F.concat(token, F.lit('"')))
            .when(depth_before > 1, F.regexp_replace(token, r'["\\]', r"\\$0"))
            .otherwise(token)
        )
        return F.struct(
            depth_after.alias("depth"),
            F.concat(acc["text"], output_token).alias("text"),
        )

    tokens = F.regexp_extract_all(text, F.lit(_STRING + r'|[\[\]{}]|[^"\[\]{}]++'), 0)
    return F.aggregate(
        tokens, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), append_token
    )["text"]


def _classify_parts(parts: DataFrame) -> DataFrame:
    """Parse each part into ``fields`` and assign its ``role``.

    The role is the ``[`` or ``,`` preceding an object, ``]`` for the end of an array, ``[]`` for an
    empty array, or ``?`` for an unparseable part.
    """
    value, text = F.col("value"), F.col("text")
    is_nested = text.rlike(rf'\A\{{(?:[^"\[{{]++|{_STRING})*+[\[{{]')
    parsed_nested = F.when(
        _parse_object(text).isNotNull(),
        _parse_object(_quote_nested(text), allowUnquotedControlChars="true"),
    )
    role = (
        F.when(F.isnotnull("fields"), F.col("mark"))
        .when(
            value.rlike(rf"\A{_SPACE}\[?{_SPACE}\]{_SPACE}\z"),
            F.regexp_replace(value, _SPACE, ""),
        )
        .otherwise("?")
    )
    return (
        parts.withColumn(
            "mark", F.regexp_extract(value, rf"\A{_SPACE}([\[,]){_SPACE}\{{", 1)
        )
        .withColumn(
            "text",
            F.when(
                F.col("mark") != "",
                F.concat(F.substr(value, F.instr(value, "{")), F.lit("}")),
            ),
        )
        .withColumn(
            "fields", F.when(is_nested, parsed_nested).otherwise(_parse_object(text))
        )
        .select(
            "file",
            "size",
            "split",
            "position",
            F.octet_length(value).alias("bytes"),
            role.alias("role"),
            "fields",
        )
    )


def _find_malformed_files(parts: DataFrame) -> DataFrame:
    """Return the files whose parts don't form a single complete array.

    ``is_tangled`` flags files where the cause may be a split at a brace inside an object.
    """
    positioned_role = F.struct("split", "position", "role")
    first_role = F.min(positioned_role)["role"]
    last_role = F.max(positioned_role)["role"]
    part_count = F.count("*")
    is_object_array = (
        (first_role == "[")
        & (last_role == "]")
        & (F.count_if(F.col("role") == ",") == part_count - 2)
    )
    # A brace at the very end of a file produces no extra part, so it is only detectable from the file size.
    size_matches = (F.max("size") - F.sum("bytes") - (part_count - 1)).isin(
        0, _BYTE_ORDER_MARK_SIZE
    )
    is_complete = size_matches & (
        is_object_array | ((part_count == 1) & (first_role == "[]"))
    )
    may_have_split_objects = F.count_if(F.col("role") == "?") > (last_role == "?").cast(
        "int"
    )
    return (
        parts.groupBy("file")
        .agg(is_complete.alias("is_whole"), may_have_split_objects.alias("is_tangled"))
        .filter("NOT is_whole")
    )


def _merge_split_objects(parts: DataFrame, scratch: Scratch) -> DataFrame:
    """Reassemble objects that were split at a brace inside a string or at the end of a nested object.

    Running totals of quotes and then of braces identify the parts that start outside any object. Files
    with unbalanced braces are dropped, because they would merge into one huge part.
    """

    def add_running_totals(df: DataFrame, **measures: Column) -> DataFrame:
        return running_totals(
            scratch.keep(df), ["file"], ["position"], measures, block=F.col("split")
        )

    without_escapes = F.regexp_replace("value", r"(?s)\\.", "")
    quote_count = F.regexp_count(without_escapes, F.lit('"'))
    open_quote = F.repeat(F.lit('"'), ((F.col("quotes") - quote_count) % 2).cast("int"))
    without_strings = F.regexp_replace(
        F.concat(open_quote, without_escapes, F.lit(PART_DELIMITER)), '"[^"]*+"?', ""
    )
    depth_delta = F.regexp_count(without_strings, F.lit(r"\{")) - F.regexp_count(
        without_strings, F.lit(r"\}")
    )
    with_depth = add_running_totals(
        add_running_totals(parts, quotes=quote_count).withColumn("step", depth_delta),
        depth=F.col("step"),
    )
    numbered = add_running_totals(
        with_depth.filter("depth_total = -1"),
        number=(F.col("depth") <= F.col("step")).cast("int"),
    )
    sorted_parts = F.array_sort(F.collect_list(F.struct("split", "position", "value")))
    return numbered.groupBy("file", "size", F.col("number").alias("position")).agg(
        F.min("split").alias("split"),
        F.array_join(sorted_parts["value"], PART_DELIMITER).alias("value"),
    )


def parse_valid_arrays(parts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``file`` and ``fields`` for each object in each valid file.

    The end of each array produces a row with null ``fields``. ``parts`` must have the columns returned
    by :func:`to_text_parts`. Parsed objects are materialized to avoid parsing them again.
    """

    def parse_and_validate(candidate_parts: DataFrame) -> tuple[DataFrame, DataFrame]:
        classified = scratch.keep(_classify_parts(candidate_parts))
        malformed_files = scratch.keep(_find_malformed_files(classified))
        return (
            adaptive_skew_join(
                classified.select("file", "fields"),
                malformed_files,
                ["file"],
                "left_anti",
            ),
            malformed_files,
        )

    objects, malformed_files = parse_and_validate(parts)
    files_to_retry = malformed_files.filter("is_tangled")
    if files_to_retry.isEmpty():
        return objects
    return objects.union(
        parse_and_validate(
            _merge_split_objects(
                adaptive_skew_join(parts, files_to_retry, ["file"], "left_semi"),
                scratch,
            )
        )[0]
    )


def read_json_arrays(
    spark: SparkSession,
    folder: str,
    name_pattern: str = "*",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read JSON array files into one row per object and one string column per field, named in snake case.

    Keys that normalize to the same name are coalesced. Numbers and nested values keep their raw text.
    A malformed file, such as a truncated one, contributes no rows and no columns. The result is valid
    for the lifetime of ``scratch``, or of the application if none is given.
    """
    scratch = scratch or Scratch(spark)
    paths = prepare_input_paths(spark, folder, name_pattern, scratch)
    parts = to_text_parts(
        spark.read.text(paths, lineSep=PART_DELIMITER, pathGlobFilter=name_pattern)
    )
    objects = parse_valid_arrays(parts, scratch).filter(F.isnotnull("fields"))
    keys = (
        objects.select(F.explode(F.map_keys("fields"))).distinct().take(MAX_FIELDS + 1)
    )
    if len(keys) > MAX_FIELDS:
        raise ValueError(
            f"the objects in {folder} have more than {MAX_FIELDS} different fields"
        )
    values_by_name = defaultdict(list)
    for (key,) in sorted(keys):
        values_by_name[snake_case(key)].append(F.col("fields")[key])
    return objects.select(
        [
            F.coalesce(*values).alias(name)
            for name, values in sorted(values_by_name.items())
            if name
        ]
    )

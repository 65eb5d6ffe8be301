"""Detect each file's licence using only built-in Spark functions.

Candidate notices are extracted from the full text: each line and paragraph containing a legal keyword,
and each block of such lines. The full text of a licence file is also a candidate. Distinct notices are
matched to templates by cosine similarity of sparse unigram and bigram TF-IDF vectors, computed as a
join on the term. A file without its own notice inherits from the licence file in its directory or the
nearest ancestor directory.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from forgepulse.llm.license_templates import PROPRIETARY, common_templates
from forgepulse.llm.tables import checkpoint_step
from forgepulse.operators.joins import lookup_join

UNRECOGNISED = "NOASSERTION"
# Limit the total template size because the template vectors are broadcast.
MAX_TEMPLATE_CHARACTERS = 8 << 20

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|(?-i:[A-Z]{2})[\w-]*))?$"
_LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "warrant",
    "distribut",
    "liab",
    "damage",
    "software",
    "released under",
    "public domain",
    "cc by",
    "cc0",
)
# Maximum number of consecutive lines without a legal keyword allowed inside a block.
_MAX_GAP_LINES = 2
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\d\n]*\n"
_COPYRIGHT_HOLDER_PATTERN = r"(?m)^[^\w\r\n]*copyright\s*(\(c\)|©|\d{4}).*?(?=all rights reserved|licensed under|released under|$)"
_WORD_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
_RESULT_COLUMNS = ("license", "similarity", "license_origin", "license_path")


def scan_licenses(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add the detected ``license`` and its provenance to each (path, text) row, and drop ``text``.

    ``license_origin`` is ``license_file`` or ``header`` for a file's own notice and ``inherited``
    otherwise. ``license_path`` is the file containing the notice, and ``similarity`` is its cosine
    similarity to the template. All are null when no licence applies. ``templates`` are (licence, text)
    pairs and default to common licences.

    Each notice matches its most similar template, provided it reaches ``min_similarity``. The notices
    of a file, or the licence files of a directory, are ranked with licence grants ahead of a bare
    "all rights reserved", then by most matching terms, then by name. An unmatched licence file,
    including a null or empty one, is NOASSERTION and still overrides those in ancestor directories.
    A row without a path does not inherit a licence.
    """
    vectors = _template_vectors(
        files.sparkSession, list(common_templates() if templates is None else templates)
    )
    path_parts = array_remove(array_remove(split("path", "/"), ""), ".")
    scanned = checkpoint_step(
        files.select(
            struct("*").dropFields("text", *_RESULT_COLUMNS).alias("row"),
            "text",
            path_parts.alias("parts"),
        )
        .withColumn(
            "is_license_file",
            try_element_at("parts", lit(-1))
            .rlike(_LICENSE_FILE_PATTERN)
            .eqNullSafe(True),
        )
        .withColumn("lowered", lower("text"))
        .withColumn(
            "lines",
            when(_has_legal_keyword(col("lowered")), split("lowered", r"\r\n?|\n")),
        )
        .withColumn("legal", _legal_line_numbers(col("lines")))
        .select(
            "row",
            "is_license_file",
            _directory(col("parts")).alias("directory"),
            _extract_notices().alias("notices"),
        )
    )
    notices = scanned.filter(size("notices") > 0).select("notices").distinct()
    notices = notices.select(
        _key(col("notices")).alias("key"), explode("notices").alias("notice")
    )
    matches = _match_templates(
        notices.select("notice").distinct(), vectors, min_similarity
    )
    matches_by_key = lookup_join(
        notices.select("key", md5("notice").alias("notice")), matches, "notice"
    )
    matches_by_key = checkpoint_step(
        matches_by_key.groupBy("key").agg(F.min("match").alias("match"))
    )

    file_matches = lookup_join(
        scanned.withColumn("key", _key(col("notices"))).drop("notices"),
        matches_by_key,
        "key",
        "left",
    )
    inherited = _nearest_license_files(
        scanned.select("directory").distinct(), file_matches.filter("is_license_file")
    )
    has_own_license = col("is_license_file") | isnotnull("match")
    source = when(has_own_license, _license_source()).otherwise(col("inherited"))
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .otherwise("inherited")
    )
    return lookup_join(file_matches, inherited, "directory", "left").select(
        "row.*",
        source["license"].alias("license"),
        source["similarity"].alias("similarity"),
        when(source.isNotNull(), origin).alias("license_origin"),
        source["path"].alias("license_path"),
    )


def _has_legal_keyword(lowered: Column) -> Column:
    return greatest(*[lowered.contains(keyword) for keyword in _LEGAL_KEYWORDS])


def _legal_line_numbers(lines: Column) -> Column:
    return array_compact(
        transform(lines, lambda line, index: when(_has_legal_keyword(line), index + 1))
    )


def _extract_notices() -> Column:
    lines = col("lines")
    legal_line_numbers = col("legal")

    def find_block_boundaries(direction: int) -> Column:
        def is_boundary(line_number: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(legal_line_numbers, index + direction) - line_number)
                > _MAX_GAP_LINES + 1,
                lit(True),
            )

        return F.filter(legal_line_numbers, is_boundary)

    def extract_block(first_line: Column, last_line: Column) -> Column:
        return array_join(F.slice(lines, first_line, last_line - first_line + 1), "\n")

    candidates = array(
        transform(
            legal_line_numbers, lambda line_number: element_at(lines, line_number)
        ),
        when(
            isnotnull(lines),
            F.filter(split("lowered", _PARAGRAPH_BREAK_PATTERN), _has_legal_keyword),
        ),
        zip_with(find_block_boundaries(-1), find_block_boundaries(1), extract_block),
        when(col("is_license_file") & isnotnull("lowered"), array("lowered")),
    )
    return array_distinct(flatten(array_compact(candidates)))


def _key(notices: Column) -> Column:
    return md5(to_json(notices))


def _directory(path_parts: Column) -> Column:
    return F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear frequency ``tf`` of each ``term`` in lower-case ``text``, ignoring copyright holders."""
    words = col("words")
    bigrams = transform(
        words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
    )
    return (
        texts.withColumn(
            "words",
            regexp_extract_all(
                regexp_replace("text", _COPYRIGHT_HOLDER_PATTERN, ""),
                lit(_WORD_PATTERN),
                0,
            ),
        )
        .select(*keys, explode(concat(words, array_compact(bigrams))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _template_vectors(
    spark: SparkSession, templates: list[tuple[str, str]]
) -> DataFrame:
    """Return each ``term`` with its ``idf`` and its ``weights`` in the L2-normalised template vectors.

    The IDF counts licences rather than templates, and is scaled so that an unseen term would score 1.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    template_array = from_json(lit(json.dumps(templates)), "array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "pair")
    )
    texts = rows.select(
        "template", col("pair")[0].alias("license"), lower(col("pair")[1]).alias("text")
    )
    n_licenses = len({name for name, _ in templates})
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    return (
        _term_frequencies(texts, ["template", "license"])
        .withColumn(
            "idf",
            (1 + log((1 + n_licenses) / (1 + doc_frequency)))
            / (1 + math.log(1 + n_licenses)),
        )
        .withColumn(
            "weight",
            weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("weights"))
    )


def _match_templates(
    notices: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each ``notice`` digest, as a struct that sorts the highest-priority match first."""
    texts = notices.select(
        col("notice").alias("text"), md5("notice").alias("notice")
    ).repartition("notice")
    notice_weight = col("tf") * coalesce("idf", lit(1.0))
    similarities = (
        _term_frequencies(texts, ["notice"])
        .join(broadcast(vectors), "term", "left")
        .withColumn(
            "own",
            notice_weight
            / sqrt(
                F.sum(notice_weight * notice_weight).over(Window.partitionBy("notice"))
            ),
        )
        .select("notice", "own", inline("weights"))
        .groupBy("notice", "template", "license")
        .agg(
            F.round(F.sum(col("own") * col("weight")), 9).alias("similarity"),
            count("*").alias("terms"),
        )
    )
    match = struct(
        (col("license") == PROPRIETARY).alias("is_bare"),
        (-col("terms")).alias("fewness"),
        "license",
        "similarity",
    )
    best_match = min_by(match, struct(-col("similarity"), match)).alias("match")
    return (
        similarities.filter(col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(best_match)
    )


def _license_source() -> Column:
    return struct(
        coalesce("match.license", lit(UNRECOGNISED)).alias("license"),
        "match.similarity",
        "row.path",
    )


def _nearest_license_files(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each directory's ``inherited`` licence by joining its ancestors to directories with a licence file."""
    best_source = min_by(
        _license_source(), struct(isnull("match"), "match", "row.path")
    ).alias("source")
    directory_licenses = license_files.groupBy(col("directory").alias("ancestor")).agg(
        best_source
    )
    directory = col("directory")
    ancestors = transform(
        sequence(lit(0), size(directory)), lambda depth: F.slice(directory, 1, depth)
    )
    candidates = directories.filter(directory.isNotNull()).select(
        directory, explode(ancestors).alias("ancestor")
    )
    nearest_source = max_by("source", size("ancestor")).alias("inherited")
    return (
        lookup_join(candidates, directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(nearest_source)
    )

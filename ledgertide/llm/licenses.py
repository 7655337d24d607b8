"""Detect each file's license: either declared in the file or inherited from the nearest directory.

Headers, notices and license files are matched against templates by cosine similarity of sparse
TF-IDF vectors over unigrams and bigrams. Vectors are stored as rows and dot products are computed
by joining on the term, so a passage is only compared with templates that share a term with it.
Passages are deduplicated before matching. Uses only built-in Spark functions.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from ledgertide.llm.license_templates import TEMPLATES
from ledgertide.llm.text import KEY, document_key, bind_once, matches, text_or_empty
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import MaterializedTable, store, materialize_with_stats

SIMILARITY_THRESHOLD = 0.5
# Assigned to a license file that matches no template. It still overrides parent directories.
UNRECOGNIZED = "NOASSERTION"

# Matches names such as LICENSE, MIT-LICENSE.md, LICENSE-2.0.txt, LICENSE.BSD and COPYING3.LIB.
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((apache|bsd|gpl|mit)[-_])?((un)?licen[sc]e|copying)\d?([-_][^/.]*(\.\d+)*)?"
    r"(\.(apache|bsd|gpl|lesser|lgpl|lib|mit))?(\.(md|rst|txt))?$"
)
# Only passages containing one of these keywords are candidates for matching.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|public domain|creative commons|redistribution"

_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?)++"
# Copyright holders and years vary between files and are irrelevant to the license terms.
_COPYRIGHT_NOTICE = (
    r"copyright (?:\(c\)|©|\d{4})[^.\n]{0,80}?(?=[.\n]|$|all rights|licensed|released)"
)
_WORD = r"\p{L}++|\d++(?:\.\d++)*+"
_FILE_COLUMNS = (*KEY, "is_license_file")


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text``. A license may have several."""
    templates_json = json.dumps(
        [{"license": key, "text": text} for key, text in TEMPLATES]
    )
    parsed = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` per key and ``term`` (unigram or bigram)."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = zip_with(
            words, next_words, lambda left, right: concat(left, lit(" "), right)
        )
        return concat(words, array_compact(bigrams))

    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    terms = bind_once(
        matches(regexp_replace(normalized, _COPYRIGHT_NOTICE, ""), _WORD),
        append_bigrams,
    )
    occurrences = texts.select(*keys, explode(terms).alias("term"))
    return occurrences.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _idf(doc_frequency: Column, n_templates: int) -> Column:
    return 1 + log((1 + n_templates) / (1 + doc_frequency))


def _build_template_index(templates: MaterializedTable) -> MaterializedTable:
    """Build an inverted index from ``term`` to its ``idf`` and L2-normalized template weights."""
    idf = _idf(count("*").over(Window.partitionBy("term")), templates.n_rows)
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    frequencies = _term_frequencies(templates.rows, "template", "license")
    vectors = frequencies.withColumn("idf", idf).withColumn("norm", norm)
    entry = struct(
        "template", "license", "norm", (weight / col("norm")).alias("unit_weight")
    )
    entries = collect_list(entry).alias("entries")
    return materialize_with_stats(vectors.groupBy("term", "idf").agg(entries))


def match_passages(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best-matching ``license`` and its ``similarity`` for each passage ``digest``.

    ``evidence`` measures how much of the template's weight the passage's ``text`` contains. IDF is
    computed from the templates alone, so results do not depend on the rest of the corpus.
    Out-of-vocabulary terms get the minimum IDF. Ties are broken by license name, ascending.
    """
    distinct_templates = templates.select("license", "text").dropna().distinct()
    templates_with_ids = materialize_with_stats(
        distinct_templates.withColumn("template", monotonically_increasing_id())
    )
    terms = store(_term_frequencies(passages, "digest"))
    joined = size_aware_join(
        terms,
        _build_template_index(templates_with_ids),
        ["term"],
        "left",
        hot_keys=True,
    )
    weighted = joined.withColumn("weight", col("tf") * coalesce("idf", lit(1.0)))
    passage_norms = weighted.groupBy("digest").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    dot_products = (
        weighted.select("digest", "weight", inline("entries"))
        .groupBy("digest", "template", "license", "norm")
        .agg(F.sum(col("weight") * col("unit_weight")).alias("product"))
    )
    similarity = F.round(col("product") / col("length"), 9)
    evidence = F.round(similarity * col("norm"), 6)
    match = struct(
        "license", similarity.alias("similarity"), evidence.alias("evidence")
    )
    best_match = min_by(match, struct(-similarity, "license", -evidence)).alias("match")
    matched = (
        dot_products.join(passage_norms, "digest").groupBy("digest").agg(best_match)
    )
    return matched.select("digest", "match.*")


def _find_declared_licenses(
    files: DataFrame, templates: DataFrame, threshold: float
) -> MaterializedTable:
    """Return the license with the highest ``evidence`` for each file with a recognized passage.

    This ranks a full license text above the "All rights reserved" that often precedes it.
    """
    text = col("text")
    all_passages = concat(
        array(when(col("is_license_file"), text)),
        matches(text, _COMMENT_BLOCK),
        split(text, r"\n[ \t\r]*+\n"),
        split(text, "\n"),
    )
    candidates = explode(
        array_distinct(
            F.filter(
                all_passages, lambda passage: passage.rlike(LICENSE_KEYWORD_PATTERN)
            )
        )
    )
    passages = files.where(text.rlike(LICENSE_KEYWORD_PATTERN)).select(
        *_FILE_COLUMNS, candidates.alias("text")
    )
    passages = store(passages.withColumn("digest", unhex(sha2("text", 256))))
    matched = match_passages(passages.select("digest", "text").distinct(), templates)
    recognized = materialize_with_stats(matched.where(col("similarity") >= threshold))
    precedence = struct(-col("evidence"), "license", -col("similarity"))
    best_match = min_by(struct("license", "similarity"), precedence).alias("stated")
    file_matches = size_aware_join(
        passages.drop("text"), recognized, ["digest"], hot_keys=True
    )
    return materialize_with_stats(file_matches.groupBy(*_FILE_COLUMNS).agg(best_match))


def _find_inherited_licenses(files: DataFrame) -> MaterializedTable:
    """Resolve ``inherited`` for each ``folder`` from the nearest license file in or above it."""
    declared = col("stated")
    license_info = struct(
        declared["license"].alias("license"), declared["similarity"].alias("similarity")
    )
    precedence = struct(
        -coalesce(declared["similarity"], lit(0.0)), "path", declared["license"]
    )
    folder_licenses = (
        files.where("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(
            min_by(license_info.withField("path", col("path")), precedence).alias(
                "inherited"
            )
        )
    )
    path_parts = split("folder", "/")
    ancestors = transform(
        path_parts, lambda _, depth: array_join(F.slice(path_parts, 1, depth + 1), "/")
    )
    folders = files.select("folder").dropna().distinct()
    folder_ancestors = store(
        folders.select("folder", posexplode(ancestors).alias("depth", "ancestor"))
    )
    ancestor_licenses = size_aware_join(
        folder_ancestors,
        materialize_with_stats(folder_licenses),
        ["ancestor"],
        hot_keys=True,
    )
    nearest = max_by("inherited", "depth").alias("inherited")
    return materialize_with_stats(ancestor_licenses.groupBy("folder").agg(nearest))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Detect the license and its origin for each row of ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``stated_in``. All
    comment blocks, paragraphs and lines are scanned, and license files are also matched as a whole.
    ``origin`` is ``stated`` if any passage meets the threshold, ``inherited`` if the license comes
    from the nearest license file in the same or an ancestor directory, and ``none`` otherwise. If a
    directory has several license files, the best match is used, with ties broken by path.

    A null or empty text declares no license, and a null path inherits none. Paths are split on
    slashes, ignoring leading and repeated ones. Null or duplicate IDs are passed through, and other
    columns are ignored.
    """
    if templates is None:
        templates = default_templates(docs.sparkSession)
    normalized_path = regexp_replace(concat(lit("/"), col("path")), "/+", "/")
    files = docs.select(
        *document_key(),
        "doc_id",
        "path",
        regexp_replace(normalized_path, r"/[^/]*\z", "").alias("folder"),
        text_or_empty("path").rlike(LICENSE_FILE_PATTERN).alias("is_license_file"),
        text_or_empty().alias("text"),
    )
    file_matches = size_aware_join(
        files.drop("text"),
        _find_declared_licenses(files, templates, threshold),
        _FILE_COLUMNS,
        "left",
    )
    no_match = struct(lit(UNRECOGNIZED), lit(None)).cast(
        file_matches.schema["stated"].dataType
    )
    fallback = when(col("is_license_file"), no_match)
    with_declared = store(
        file_matches.withColumn("stated", coalesce("stated", fallback)).drop(*KEY)
    )
    with_inherited = size_aware_join(
        with_declared,
        _find_inherited_licenses(with_declared),
        ["folder"],
        "left",
        hot_keys=True,
    )
    effective_license = coalesce(
        col("stated").withField("path", col("path")), col("inherited")
    )
    origin = when(isnotnull("stated"), "stated").when(
        isnotnull("inherited"), "inherited"
    )
    return with_inherited.select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.otherwise("none").alias("origin"),
        effective_license["path"].alias("stated_in"),
    )

"""Extract the main text of web pages by inferring each site's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (SIGMOD 2003). A
token's *occurrence vector* holds its count on each page of a host. Tokens generated by the same
part of a template share a vector and form an *equivalence class*. The frequent classes that are
consistently ordered and nested make up the template; the text between them fills its slots.

Vectors are compared by a sum of hashes, so every step supports partial aggregation across a host's
pages and no task has to load all of them.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    first,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from promptaudit.llm.blocks import Columns, take_columns, map_blocks
from promptaudit.llm.corpus import string_or_empty, read_corpus_table
from promptaudit.llm.html_slots import (
    TemplateToken,
    Template,
    extract_main_blocks,
    match_template,
)
from promptaudit.llm.html_tokens import Token, tokenize
from promptaudit.llm.workspace import workspace
from promptaudit.operators.lookup import broadcast_if_small

MIN_TAG_SHARE = 0.1
MIN_TEXT_SHARE = 0.5
MIN_TEXT_PAGES = 5
MAX_BROKEN_SHARE = 0.05

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def infer_templates(
    pages: DataFrame, min_text_pages: int = MIN_TEXT_PAGES
) -> DataFrame:
    """Infer a `template` per `host`: token roles and their positions in valid equivalence classes.

    A tag is frequent if it appears on at least 10% of the host's pages, with a minimum of two. A
    text token must appear on at least half of them, with a minimum of `min_text_pages`, and share
    its class with a tag. This excludes text that only some articles quote. These thresholds limit
    a template to ten times the host's average page length.
    """
    host_pages = _with_host(pages).filter(isnotnull("host"))
    with workspace(pages.sparkSession, "templates") as save:
        classes = save(_find_equivalence_classes(host_pages, min_text_pages))
        match_stats = _evaluate_templates(
            host_pages, _collect_host_templates(classes.withColumn("weight", lit(0.0)))
        )
        violation_count = F.sum("broken").over(Window.partitionBy("host", "class_id"))
        valid_classes = (
            classes.join(match_stats, ["host", "role"], "left")
            .withColumns(
                {"broken": zeroifnull(violation_count), "weight": zeroifnull("weight")}
            )
            .filter(col("broken") <= MAX_BROKEN_SHARE * col("support"))
        )
        return _collect_host_templates(
            valid_classes.withColumn("weight", col("weight") / col("support"))
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Parse each row's full `html` and return `page_id`, `url`, `text` and `n_chars`.

    `text` holds the article's blocks in page order, separated by blank lines. It excludes template
    text, menus, headers, footers, sidebars, notices, ads, forms, link lists and reader comments.

    HTML that is null or has no text yields an empty string. Pages whose host is unknown or has no
    template fall back to their own markup. Duplicate rows are each extracted, and each counts as a
    page of its host.
    """

    def extract_batch(block: pa.RecordBatch) -> Columns:
        texts = [
            "\n\n".join(extract_main_blocks(*page))
            for page in _tokens_and_templates(block)
        ]
        lengths = list(map(len, texts))
        return {
            "page_id": block["page_id"],
            "url": block["url"],
            "text": texts,
            "n_chars": lengths,
        }

    schema = "page_id bigint, url string, text string, n_chars bigint"
    return map_blocks(
        _with_templates(_with_host(pages), templates, "left"), extract_batch, schema
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(
        regexp_extract(lower(string_or_empty("url")), _HOST_PATTERN, 1), lit("")
    )
    return pages.select(
        "page_id", "url", string_or_empty("html").alias("html"), host.alias("host")
    )


def _rows_to_columns(rows: list[tuple], *names: str) -> dict[str, Any]:
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T))


def _count_tokens(block: pa.RecordBatch) -> Columns:
    """Return one row per page and role, with the role's occurrence count and first position."""
    rows = []
    for page_idx, html in enumerate(block["html"].to_pylist()):
        role_stats: dict[int, list[int]] = {}
        for position, (role, _, text, _) in enumerate(tokenize(html)):
            if role in role_stats:
                role_stats[role][-1] += 1
            else:
                role_stats[role] = [page_idx, role, bool(text), position, 1]
        rows += role_stats.values()
    columns = _rows_to_columns(rows, "row", "role", "is_text", "place", "times")
    return columns | take_columns(block, ["host", "page"], columns["row"])


def _find_equivalence_classes(pages: DataFrame, min_text_pages: int) -> DataFrame:
    """Return each host's frequent roles with all `TemplateToken` fields except `weight`."""
    keyed_pages = pages.select(
        "host", "html", xxhash64("page_id", "url", "html").alias("page")
    )
    schema = (
        "host string, page bigint, role bigint, is_text int, place bigint, times bigint"
    )
    vectors = (
        map_blocks(keyed_pages, _count_tokens, schema)
        .groupBy("host", "role", (col("is_text") == 1).alias("is_text"))
        .agg(
            count("*").alias("support"),
            F.sum("times").alias("times"),
            F.sum(F.hash("page", "times")).alias("vector"),
            avg("place").alias("place"),
        )
        .filter(col("support") >= when(col("is_text"), min_text_pages).otherwise(2))
    )
    min_share = when(col("is_text"), MIN_TEXT_SHARE).otherwise(MIN_TAG_SHARE)
    class_window = Window.partitionBy("host", "support", "times", "vector")
    ordered_window = class_window.orderBy("place", "role")
    return (
        vectors.join(broadcast_if_small(pages.groupBy("host").count()), "host")
        .filter(col("support") >= min_share * col("count"))
        .withColumns(
            {
                "class_id": first("role").over(ordered_window),
                "index": row_number().over(ordered_window) - 1,
                "size": count("*").over(class_window),
                "has_tag": bool_or(~col("is_text")).over(class_window),
            }
        )
        .filter("has_tag")
        .withColumn("is_record", (col("times") > col("support")) & (col("size") > 2))
    )


def _collect_host_templates(template_tokens: DataFrame) -> DataFrame:
    template = collect_list(struct("role", *TemplateToken._fields)).alias("template")
    return broadcast_if_small(template_tokens.groupBy("host").agg(template))


def _with_templates(pages: DataFrame, templates: DataFrame, how: str) -> DataFrame:
    """Join templates to pages as JSON, so a worker decodes each once rather than once per page."""
    return pages.join(
        templates.withColumn("template", to_json("template")), "host", how
    )


@lru_cache(maxsize=256)
def _decode_template(template: str | None) -> Template:
    return {
        fields.pop("role"): TemplateToken(**fields)
        for fields in json.loads(template or "[]")
    }


def _tokens_and_templates(
    block: pa.RecordBatch,
) -> Iterator[tuple[list[Token], Template]]:
    pages = block["html"].to_pylist()
    templates = block["template"].to_pylist()
    return zip(map(tokenize, pages), map(_decode_template, templates))


def _evaluate_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Match pages against their templates and aggregate the results by `host` and `role`.

    `broken` counts the pages that violate the class starting with that role, and `weight` sums the
    weighted content length of the role's region.
    """

    def match_batch(block: pa.RecordBatch) -> Columns:
        rows = []
        for page_idx, (tokens, template) in enumerate(_tokens_and_templates(block)):
            violations, weights = match_template(tokens, template)
            rows += [(page_idx, class_id, 1, 0) for class_id in violations]
            rows += [
                (page_idx, role, 0, weights[role])
                for role in weights.keys() & template.keys()
            ]
        columns = _rows_to_columns(rows, "row", "role", "broken", "weight")
        return columns | take_columns(block, ["host"], columns["row"])

    schema = "host string, role bigint, broken bigint, weight bigint"
    return (
        map_blocks(
            _with_templates(pages.select("host", "html"), templates, "inner"),
            match_batch,
            schema,
        )
        .groupBy("host", "role")
        .agg(F.sum("broken").alias("broken"), F.sum("weight").alias("weight"))
    )


def query_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text of each web page with site boilerplate removed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_templates(pages))

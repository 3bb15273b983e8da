"""Replace PII with realistic surrogates, keeping the text readable and entity references consistent.

Only built-in Spark expressions run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.functions.records import let, once
from logloom.llm.columns import interleave
from logloom.llm.entities import (
    resolve_entity,
    may_have_mentions,
    build_mention_pattern,
    extract_name_parts,
)
from logloom.llm.surrogates import assign_surrogates, format_surrogate
from logloom.operators.joins import lookup_join


def pseudonymize(
    docs: DataFrame, key: str, kinds_column: str | None = None
) -> DataFrame:
    """Replace PII with surrogates throughout the `text` of `docs` (`doc_id`, `text` and any other columns).

    Detects email, IPv4 and public IPv6 addresses, phone and social security numbers, valid card numbers and European
    IBANs, and person names. A name is detected by a title or a known given name; each of its parts is then replaced
    anywhere in that text, including in uppercase. Surrogates preserve the kind, format and script of the original, and
    the gender of a name. Across the corpus, all variants of an entity map to the same surrogate, distinct entities map
    to distinct surrogates, and no surrogate collides with a real value detected in the corpus.

    Anyone who knows `key` can verify guesses of the original values. It appears in Spark query plans, so treat those
    as secret too.

    If `kinds_column` is set, that column is added or replaced with the kind of each replacement, in order. All other
    columns are unchanged, as are null, empty and PII-free texts. Rows with null or duplicate ids are processed
    normally, and empty input gives empty output. Only documents with a match are shuffled.
    """
    text = F.col("text")
    rows = docs.select("doc_id", text, F.struct("*").alias("row")).withColumn(
        "flagged", once(may_have_mentions(text))
    )
    # The id avoids skew from heavily duplicated texts, and the hash distinguishes rows that share an id.
    flagged = rows.filter("flagged").withColumn(
        "row_key", F.concat_ws(":", "doc_id", F.sha2(text, 256))
    )
    matches = flagged.select(
        "row_key",
        F.posexplode_outer(let(extract_name_parts(text), _mentions)).alias(
            "position", "found"
        ),
    )
    mentions = materialize(
        matches.select("row_key", "position", "found.mention", "found.entity.*")
    )
    surrogates = assign_surrogates(mentions.filter(F.col("kind").isNotNull()), key)
    replacement = F.when(
        F.col("kind").isNotNull(),
        format_surrogate(F.col("mention"), F.col("kind"), F.col("surrogate")),
    )
    edit = F.struct("position", F.coalesce(replacement, "mention").alias("new"), "kind")
    edits = lookup_join(mentions, surrogates, "kind", "value").select(
        "row_key", edit.alias("edit")
    )
    edits = edits.groupBy("row_key").agg(
        F.sort_array(F.collect_set("edit")).alias("edits")
    )

    joined = flagged.join(edits, "row_key")
    updates = {
        "text": interleave(
            F.split(text, build_mention_pattern(extract_name_parts(text))),
            F.col("edits.new"),
        )
    }
    unflagged = rows.filter("flagged IS NOT TRUE").select("row.*")
    if kinds_column:
        updates[kinds_column] = F.array_compact("edits.kind")
        unflagged = unflagged.withColumn(kinds_column, F.array().cast("array<string>"))
    return unflagged.union(
        joined.select(
            *(updates.get(name, F.col("row")[name]) for name in unflagged.columns)
        )
    )


def _mentions(names: Column) -> Column:
    return F.transform(
        F.regexp_extract_all("text", build_mention_pattern(names), 0),
        lambda mention: F.struct(
            mention.alias("mention"), resolve_entity(mention, names).alias("entity")
        ),
    )

"""Find benchmark passages in documents by a prefix-filtered containment join.

An item is cut into windows of consecutive words. A window can only occur where
its rarest word does, so that one word is the whole prefix to join on. The
word's place in the window then fixes where the window would begin and end, and
the words between are compared exactly. Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.textkeys import ascii_words, text_key
from pitchlake.workspace import Scratch

# At most so many windows are sent to every executor at a time.
WINDOWS_PER_BLOCK = 100_000


def item_windows(items: DataFrame, window_words: int = 10) -> DataFrame:
    """Distinct ``item_id``, ``window`` of all items; a shorter item is one window, one without words none."""
    words = items.select("item_id", ascii_words().alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window_words))
    starts = words.select("item_id", "words", size.alias("size"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start"))
    return starts.select("item_id", F.slice("words", F.col("start"), F.col("size")).alias("window")).distinct()


def window_prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with their rarest word over all documents (``prefix``) and its place (``place``, from 0)."""
    known = windows.select(F.explode("window").alias("word")).distinct()
    seen = docs.select(F.explode(ascii_words()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    rarity = known.join(seen, "word", "left").select("word", F.coalesce("seen", F.lit(0)).alias("seen"))
    ranked = windows.select("item_id", "window", F.posexplode("window").alias("place", "word")).join(rarity, "word")
    return ranked.groupBy("item_id", "window").agg(
        F.min(F.struct("seen", "word", "place")).alias("rarest")
    ).select("item_id", "window", F.col("rarest.word").alias("prefix"), F.col("rarest.place").alias("place"))


def window_occurrences(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every occurrence of a window: the text's key, ``item_id``, ``start`` (from 0) and ``size``."""
    places = docs.select(*text_key(), ascii_words().alias("words")).select(
        "text_a", "text_b", "words", F.posexplode("words").alias("at", "prefix")
    )
    start = F.col("at") - F.col("place")
    size = F.size("window")
    found = (
        (start >= 0) & (start + size <= F.size("words"))
        # Compared only where both bounds hold: a slice may not begin before the text.
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
    )
    blocks = -(-prefixes.count() // WINDOWS_PER_BLOCK)
    parts = [prefixes.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k) for k in range(blocks)] or [prefixes]
    joined = [places.join(F.broadcast(part), "prefix").where(found) for part in parts]
    return reduce(DataFrame.unionByName, joined).select(
        "text_a", "text_b", "item_id", start.alias("start"), size.alias("size")
    )


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` added.

    A document word is hit if it lies in an occurrence of a window;
    ``item_ids`` are the items with such windows (an empty list if none).
    Null and empty texts have no words. Rows are matched by their text, so ids
    may repeat or be null; columns of these four names are replaced. Items with
    a null id count for hits but not in ``item_ids``.
    """
    prefixes = Scratch(docs.sparkSession, "windows").keep(
        window_prefixes(docs, item_windows(items, window_words)), "prefixes"
    )
    spans = window_occurrences(docs, prefixes).groupBy("text_a", "text_b").agg(
        F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"),
        F.collect_set("item_id").alias("found_items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["start"] + span["size"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["start"] + span["size"] - F.greatest(done["end"], span["start"])))
            .alias("n"),
        ),
        lambda done: done["n"],
    )
    hits = spans.select("text_a", "text_b", covered.alias("hit_words"), "found_items")
    new = {
        "n_words": F.greatest(F.col("word_count"), F.lit(0)).cast("long"),
        "n_hit": F.coalesce("hit_words", F.lit(0)).cast("long"),
        "item_ids": F.coalesce("found_items", F.array().cast(hits.schema["found_items"].dataType)),
        "contaminated": F.col("hit_words").isNotNull(),
    }
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new]).alias("row")
    left = docs.select(row, *text_key(), F.coalesce(F.size(ascii_words()), F.lit(0)).alias("word_count"))
    return left.join(hits, ["text_a", "text_b"], "left").select(
        "row.*", *[column.alias(name) for name, column in new.items()]
    )

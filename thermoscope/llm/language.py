"""Language identification by compression with a dictionary of known text for each language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
LEVEL = 9
WORD_CHARACTER = re.compile(r"[^\W\d_]")  # letters, and signs for numbers such as ½
VERDICT = "lang string, score double, accepted boolean"


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_texts: int = 60,
    max_chars: int = 1000,
) -> dict[str, bytes]:
    """A dictionary of sample text for each language, the most common language first.

    It takes the first ``max_chars`` characters of at most ``max_texts`` distinct
    texts of each language, so the size of a dictionary has a bound. Texts are chosen
    by their hash: copies count once, and a run over the same rows learns the same.
    Rows with a null language or a text without a letter are left out; with none left
    the result is empty.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("distinct"))
    counts = counts.orderBy(F.desc("n"), "lang").collect()
    if not counts:
        return {}
    # about eight times the distinct texts that are needed, before any of them is shuffled
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, 8 * max_texts / r["distinct"]))))
    order = F.xxhash64("text")
    some = rows.where(F.pmod(order, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    some = some.groupBy("lang", order.alias("order")).agg(F.min(F.substring("text", 1, max_chars)).alias("text"))
    ranked = some.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
    texts: dict[str, list[str]] = {r["lang"]: [] for r in counts}
    for r in ranked.where(F.col("place") <= max_texts).orderBy("lang", "order").collect():
        texts[r["lang"]].append(r["text"])
    return {name: "\n".join(found).lower().encode() for name, found in texts.items() if found}


def language(text: Column | str, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """Struct column with the language whose dictionary compresses each whole text best.

    ``score`` is the share of the second-best size that the best saves, from 0 to 1.
    ``accepted`` is false if that is under ``min_margin``. Long texts are compressed
    in blocks, so that they lean on the dictionaries to their end. Of equal sizes the
    more common language wins. The language is ``und``, with score 0 and not accepted,
    for a text that is null or has no letter, and if no dictionary was learned; with
    a single language the score is 1.
    """

    @F.arrow_udf(VERDICT)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = list(dictionaries)
        compressors = []
        for d in dictionaries.values():  # tables of a size for blocks, not for streams of any length
            fit = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=BLOCK_BYTES, dict_size=len(d), write_content_size=False)
            known = zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compressors.append(zstandard.ZstdCompressor(compression_params=fit, dict_data=known))

        def verdict(text: str | None) -> tuple[str, float, bool]:
            if not text or not names or not any(m.group().isalpha() for m in WORD_CHARACTER.finditer(text)):
                return "und", 0.0, False
            data = text.lower().encode("utf-8", "surrogatepass")
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
            best = int(sizes.argmin())
            rest = np.delete(sizes, best)
            score = 1.0 - float(sizes[best] / rest.min()) if len(rest) else 1.0
            return names[best], score, score >= min_margin

        for texts in batches:
            found = list(zip(*map(verdict, texts.to_pylist()))) or [(), (), ()]
            types = (pa.string(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(found, types)], ["lang", "score", "accepted"])

    return identify(text)

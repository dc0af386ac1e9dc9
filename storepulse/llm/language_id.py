"""Language identification with character Kneser-Ney language models.

Counts of four-character sequences are gathered over all labelled texts.  Each
language gets an interpolated Kneser-Ney model, whose counts stay in a table of
any size.  Texts are scored in slices, each joined with the counts of just the
sequences in it.  A text belongs to the language with the lowest cross-entropy
per character.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.textbytes import slices
from storepulse.sources.sinks import materialize, new_run_dir

ORDER = 4
SLICE_BYTES = 12 << 20  # texts that share one request for counts
PIECE_BYTES = 1 << 20  # texts that are cut into sequences at once
TYPICAL = 0.995  # part of the labelled texts that the acceptance limit lets pass
UNKNOWN = "und"
CHARACTER = np.uint64(16)
SCORES = "doc_id long, labelled boolean, lang_pred string, score double, cross_entropy double"


@functools.cache
def _letters() -> np.ndarray:
    """For each character of the basic plane, itself if it is a letter, else 0."""
    return np.array([k if chr(k).isalpha() else 0 for k in range(1 << 16)], np.uint64)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed sequences of ``ORDER`` characters that end at each letter or word end.

    Characters are lower-cased and everything between words counts as one break.
    Also returns the offsets of each text's sequences; a text without letters has none.
    """
    texts = pc.utf8_lower(texts.fill_null(""))
    ends = np.cumsum(pc.utf8_length(texts).to_numpy()).astype(np.int64) + np.arange(1, len(texts) + 1)
    codes = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode("utf-32-le", "replace"), np.uint32)
    high = codes >> 16 != 0
    letters = _letters()[codes & 0xFFFF]
    rare, which = np.unique(codes[high], return_inverse=True)  # letters beyond the basic plane share its numbers
    letters[high] = np.array([max(k & 0xFFFF, 1) if chr(k).isalpha() else 0 for k in rare.tolist()], np.uint64)[which]
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0  # one break behind each word
    offsets = np.append(0, np.cumsum(kept))[np.append(0, ends)]
    letters = letters[kept]
    packed = letters.copy()
    for back in range(1, ORDER):
        packed[back:] |= letters[:-back] << np.uint64(back) * CHARACTER
    for back in range(1, ORDER):  # nothing of the text before
        first = offsets[:-1][np.diff(offsets) >= back] + back - 1
        packed[first] &= (np.uint64(1) << np.uint64(back) * CHARACTER) - np.uint64(1)
    return packed, offsets


def _add(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts, heads) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for begin, end in slices(batch.column(1)):
            part = batch.slice(begin, end - begin)
            for lang in pc.unique(part.column(0)).to_pylist():
                packed, _ = sequences(part.filter(pc.equal(part.column(0), lang)).column(1))
                keys, counts = np.unique(packed, return_counts=True)
                known = totals.get(lang, (keys[:0], counts[:0]))
                totals[lang] = _add(np.append(known[0], keys), np.append(known[1], counts))
    for lang, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
            ["lang", "sequence", "n"])


@dataclass
class Models:
    """Interpolated Kneser-Ney models of all languages."""

    languages: list[str]
    discounts: np.ndarray  # a row per sequence length, a column per language
    characters: np.ndarray  # sum of the single characters' counts per language
    alphabet: int  # distinct characters of all languages
    counts: DataFrame  # size, sequence, parts (lang, n, total and kinds of what follows it)
    limit: float = np.inf  # cross-entropy that labelled texts seldom pass


def _tail(size: int) -> int:
    """Mask of a sequence's last ``size`` characters."""
    return (1 << size * int(CHARACTER)) - 1


def _parts(packed: np.ndarray) -> list[np.ndarray]:
    """Distinct sequences of 1 to ``ORDER`` characters that the models of ``packed`` look up."""
    found = [np.unique(packed)]
    for size in range(ORDER - 1, 0, -1):
        found.insert(0, np.unique(np.append(found[0] >> CHARACTER, found[0] & np.uint64(_tail(size)))))
    return found


def _pieces(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences of some of the texts after another, so that few are held in full."""
    for chunk in texts.chunks:
        for begin, end in slices(chunk, PIECE_BYTES):
            yield sequences(chunk.slice(begin, end - begin))


def _asked(texts: pa.Table) -> pa.Table:
    """The sequences whose counts a slice needs."""
    parts = _parts(np.concatenate([np.unique(packed) for packed, _ in _pieces(texts["text"])]))
    asked = np.concatenate(parts).view(np.int64)
    return pa.table({"slice": np.full(len(asked), texts["slice"][0].as_py()),
                     "size": np.repeat(np.arange(1, ORDER + 1, dtype=np.int32), [len(p) for p in parts]),
                     "sequence": asked})


def _entropies(texts: pa.ChunkedArray, counts: pa.Table, discounts: np.ndarray, characters: np.ndarray,
               alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character under each model, and each text's length."""
    pieces = []  # per piece: its distinct sequences, which of them comes where, offsets of the texts
    for packed, offsets in _pieces(texts):
        own = np.unique(packed)
        pieces.append((own, np.searchsorted(own, packed).astype(np.int32), offsets))
    lengths = np.concatenate([np.diff(offsets) for _, _, offsets in pieces])
    entropies = np.zeros((len(texts), len(characters)))
    if not lengths.any():
        return entropies, lengths
    parts = _parts(np.concatenate([own for own, _, _ in pieces]))
    begin = np.cumsum([0, *map(len, parts)])
    links = [(np.searchsorted(parts[k - 1], parts[k] >> CHARACTER),
              np.searchsorted(parts[k - 1], parts[k] & np.uint64(_tail(k)))) for k in range(1, ORDER)]
    size, sequence = counts["size"].to_numpy(), counts["sequence"].to_numpy().view(np.uint64)
    place = np.zeros(len(size), np.int64)
    for k in range(ORDER):
        own = size == k + 1
        place[own] = begin[k] + np.searchsorted(parts[k], sequence[own])
    known = counts["parts"].combine_chunks()
    place = np.repeat(place, known.value_lengths().to_numpy())
    lang, *numbers = (known.flatten().field(name).to_numpy() for name in ("lang", "n", "total", "kinds"))
    order = np.argsort(lang, kind="stable")
    place, numbers = place[order], [column[order] for column in numbers]
    bounds = np.searchsorted(lang[order], np.arange(len(characters) + 1))
    for k in range(len(characters)):
        own = slice(bounds[k], bounds[k + 1])
        seen, total, kinds = (np.split(np.bincount(place[own], column[own], begin[-1]), begin[1:-1]) for column in numbers)
        chance = (seen[0] + 0.5) / (characters[k] + 0.5 * (alphabet + 1))
        for n, (context, shorter) in enumerate(links, 1):
            discount, follow = discounts[n, k], np.maximum(total[n - 1], 1)
            weight = np.where(total[n - 1] > 0, discount * kinds[n - 1] / follow, 1.0)
            chance = np.maximum(seen[n] - discount, 0) / follow[context] + weight[context] * chance[shorter]
        bits, row = -np.log(chance), 0
        for own, which, offsets in pieces:
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                entropies[row + filled, k] = np.add.reduceat(
                    bits[np.searchsorted(parts[-1], own)][which], offsets[filled]) / np.diff(offsets)[filled]
            row += len(offsets) - 1
    return entropies, lengths


def _learn(labelled: DataFrame) -> Models | None:
    """Models of every language in ``labelled`` (lang, text), from all its texts, without a limit."""
    path = new_run_dir(labelled.sparkSession, "language_counts")
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    longest = materialize(labelled.mapInArrow(_count, "lang string, sequence long, n long").groupBy(
        "lang", "sequence").agg(F.sum("n").alias("n")), f"{path}/longest")
    languages = sorted(row.lang for row in longest.select("lang").distinct().collect())
    if not languages:
        return None
    number = (F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1).cast("int")
    level = longest.withColumn("lang", number)
    zero, tables = F.lit(0).cast("long"), []
    for size in range(ORDER, 0, -1):
        tables.append(level.select(F.lit(size).alias("size"), "sequence", "lang", "n", zero.alias("total"), zero.alias("kinds")))
        if size > 1:
            follow = level.groupBy("lang", F.shiftrightunsigned("sequence", int(CHARACTER)).alias("sequence")).agg(
                F.sum("n").alias("total"), F.count("*").alias("kinds"))
            tables.append(follow.select(F.lit(size - 1), "sequence", "lang", zero, "total", "kinds"))
            level = level.groupBy("lang", F.col("sequence").bitwiseAND(F.lit(_tail(size - 1))).alias("sequence")).agg(
                F.count("*").alias("n"))  # in how many contexts it occurs
    counts = materialize(functools.reduce(DataFrame.unionAll, tables).groupBy("size", "sequence").agg(
        F.collect_list(F.struct("lang", "n", "total", "kinds")).alias("parts")), f"{path}/counts")

    discounts, characters = np.full((ORDER, len(languages)), 0.5), np.zeros(len(languages))
    for row in counts.select("size", F.inline("parts")).groupBy("size", "lang").agg(
            F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"),
            F.sum("n").alias("n")).collect():
        if row.once:
            discounts[row.size - 1, row.lang] = np.clip(row.once / (row.once + 2 * row.twice), 0.1, 0.9)
        if row.size == 1:
            characters[row.lang] = row.n
    return Models(languages, discounts, characters, counts.where("size = 1").count(), counts)


def _scores(docs: DataFrame, models: Models) -> DataFrame:
    """Best language and cross-entropy of every one of ``docs`` (doc_id, text, labelled)."""
    names = np.array([*models.languages, UNKNOWN], object)
    facts = models.discounts, models.characters, models.alphabet

    def identify(texts: pa.Table, counts: pa.Table) -> pa.Table:
        entropies, lengths = _entropies(texts["text"], counts, *facts)
        best, least = entropies.argmin(axis=1), entropies.min(axis=1)
        belief = 1 / np.exp(-(entropies - least[:, None]) * np.minimum(lengths, 100)[:, None]).sum(axis=1)
        return pa.table({
            "doc_id": texts["doc_id"], "labelled": texts["labelled"],
            "lang_pred": pa.array(names[np.where(lengths > 0, best, -1)], pa.string()),
            "score": np.where(lengths > 0, belief, 0.0), "cross_entropy": least})

    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SLICE_BYTES + 1))
    texts = docs.select(part.alias("slice"), "doc_id", "text", "labelled").groupBy("slice")
    counts = texts.applyInArrow(_asked, "slice long, size int, sequence long").join(
        models.counts, ["size", "sequence"]).select("slice", "size", "sequence", "parts")
    return texts.cogroup(counts.groupBy("slice")).applyInArrow(identify, SCORES)


def _limit(scores: DataFrame) -> float:
    """Cross-entropy, to four places, that all but a few of the labelled texts stay below."""
    rounded = F.round("cross_entropy", 4)  # so few values that their counts fit one task
    limit = scores.where(F.col("labelled") & (F.col("lang_pred") != UNKNOWN)).agg(
        F.percentile(rounded, F.lit(TYPICAL))).first()[0]
    return np.inf if limit is None else limit


def _accepted(limit: float) -> Column:
    return (F.col("lang_pred") != UNKNOWN) & (F.round("cross_entropy", 4) <= limit)


def train(labelled: DataFrame) -> Models | None:
    """Models of every language in ``labelled`` (lang, text), from all its texts.

    A text's language is rejected later if its cross-entropy passes what 99.5
    percent of all labelled texts stay below.  None if there is no labelled letter.
    """
    models = _learn(labelled)
    if models is not None:
        texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
            F.monotonically_increasing_id().alias("doc_id"), "text", F.lit(True).alias("labelled"))
        # written once, since ids may change when they are computed again
        texts = materialize(texts, new_run_dir(labelled.sparkSession, "language_limit"))
        models.limit = _limit(_scores(texts, models))
    return models


def identify_languages(docs: DataFrame, models: Models | None) -> DataFrame:
    """Language of every one of ``docs`` (doc_id, text).

    ``lang_pred`` is the language with the lowest cross-entropy, ``und`` for null
    texts and texts without letters; ``score`` is its share of belief against
    the other languages, 0 for ``und``.  ``accepted`` is false where even the
    best model fits worse than labelled texts do.
    """
    if models is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("cross_entropy"), F.lit(False).alias("accepted"))
    return _scores(docs.select("doc_id", "text", F.lit(False).alias("labelled")), models).select(
        "doc_id", "lang_pred", "score", "cross_entropy", _accepted(models.limit).alias("accepted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document under ``root``.

    The models learn from two thirds of the documents; ``held_out`` marks the rest.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = _learn(docs.where(~held_out))
    if models is None:
        found = identify_languages(docs, None)
    else:  # the labelled texts are scored with all others, so the limit needs no pass of its own
        labelled = ~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()
        scores = materialize(_scores(docs.select("doc_id", "text", labelled.alias("labelled")), models),
                             new_run_dir(spark, "language_scores"))
        found = scores.withColumn("accepted", _accepted(_limit(scores)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")

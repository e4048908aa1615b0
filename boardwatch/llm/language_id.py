"""Language identification in two steps: the language family, then the language within it.

Both steps are votes of linear support vector machines, one for each pair, on
hashed letter sequences. They are trained on a bounded sample of labelled texts.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed
from boardwatch.llm.texts import map_texts

#: Families of related languages; a language that is in none is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "malayic": ("id", "ms"),
    "sinitic": ("zh", "yue"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}
#: Training texts of each language at most: those whose doc_id has the smallest hashes.
SAMPLE_TEXTS = 800
#: Features that the letter pairs and triples of a text are hashed to.
FEATURES = 2048
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def features(text: str) -> np.ndarray | None:
    """Unit vector of the letter pairs and triples in a text; None if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return None
    codes = np.concatenate(([np.uint32(0)], np.where(letters, codes, np.uint32(0)), [np.uint32(0)]))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    counts = np.zeros(FEATURES)
    for hashed in (pairs, triples):
        counts += np.bincount((hashed ^ hashed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(21), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def train(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 20) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss.

    x has a row for each text, y is 1 or -1. By dual coordinate descent in a fixed order.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    squares = np.einsum("ij,ij->i", x, x, dtype=float) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - gradient / squares[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights


class LanguageModel:
    """Weights of the machine of each pair of families, and of each pair of languages within a family."""

    def __init__(self, languages: list[str], machines: dict[tuple[str, str], np.ndarray]) -> None:
        self.machines = machines
        self.members: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.members.setdefault(family_of(language), []).append(language)

    def vote(self, x: np.ndarray, names: list[str]) -> tuple[str, float]:
        """The name that wins most pairs, and its smallest margin; ties go to the larger sum of margins."""
        margins: dict[str, list[float]] = {name: [] for name in names}
        for a, b in combinations(names, 2):
            weights = self.machines[a, b]
            margin = float(x @ weights[:-1] + weights[-1])
            margins[a].append(margin)
            margins[b].append(-margin)
        won = max(names, key=lambda n: (sum(m > 0 for m in margins[n]), sum(margins[n])))
        return won, min(margins[won], default=np.inf)

    def predict(self, text: str) -> tuple[str, float]:
        """Language and confidence of a text: (und, 0) without letters or training."""
        x = features(text) if self.members else None
        if x is None:
            return UNKNOWN, 0.0
        family, sure = self.vote(x, sorted(self.members))
        language, surer = self.vote(x, self.members[family])
        return language, float(1 / (1 + np.exp(-2 * min(sure, surer))))


def family_of(language: str) -> str:
    """Name of a language's family; those outside FAMILIES get one of their own."""
    return "family " + FAMILY_OF.get(language, f"of {language}")


def last_of_sample(labelled: DataFrame, sample_texts: int) -> DataFrame:
    """For each language (of_lang) the hash of doc_id (last) up to which its documents are in the sample.

    Hashes are counted in bins first, so that only the bins around the end of
    the sample are put in order, however many documents a language has.
    """
    hashes = labelled.select("lang", F.xxhash64("doc_id").alias("hash")).distinct().withColumn("bin", F.shiftright("hash", 52))
    up_to = Window.partitionBy("lang").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = (hashes.groupBy("lang", "bin").count().withColumn("before", F.coalesce(F.sum("count").over(up_to), F.lit(0)))
            .where(F.col("before") < sample_texts).groupBy(F.col("lang").alias("of_lang")).agg(F.max("bin").alias("end")))
    near = hashes.join(F.broadcast(ends), (F.col("lang") == F.col("of_lang")) & (F.col("bin") <= F.col("end")))
    place = F.row_number().over(Window.partitionBy("of_lang").orderBy("hash"))
    return near.withColumn("place", place).where(F.col("place") <= sample_texts).groupBy("of_lang").agg(F.max("hash").alias("last"))


def fit_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Train on the text and lang of `docs`; each pair's machine is trained in a task of its own.

    Rows without text, letters or lang are left out. At most `sample_texts`
    texts of each language are read, chosen by the hash of doc_id.
    """
    labelled = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
                .select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text"))
    last = last_of_sample(labelled, sample_texts).transform(checkpointed)
    languages = [r[0] for r in last.select("of_lang").collect()]
    families = sorted({family_of(x) for x in languages})
    pairs = list(combinations(families, 2)) + [p for f in families for p in combinations(sorted(x for x in languages if family_of(x) == f), 2)]
    texts = (labelled.join(F.broadcast(last), (F.col("lang") == F.col("of_lang")) & (F.xxhash64("doc_id") <= F.col("last")))
             .select("doc_id", "lang", "text"))

    def examples(batches):
        for batch in batches:
            rows = [(k, doc_id, 1 if name == pairs[k][0] else -1, x.tobytes())
                    for doc_id, language, text in zip(*(c.to_pylist() for c in batch.columns))
                    if (x := features(text)) is not None
                    for k in range(len(pairs)) for name in (language, family_of(language)) if name in pairs[k]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                                                 ["pair", "doc_id", "side", "features"])

    def machine(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("features", "ascending")])
        x = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
        weights = train(x, table["side"].to_numpy().astype(float))
        return pa.table({"pair": pa.array([table["pair"][0].as_py()], pa.int32()), "weights": [weights.tobytes()]})

    trained = (texts.mapInArrow(examples, "pair int, doc_id long, side int, features binary")
               .groupBy("pair").applyInArrow(machine, "pair int, weights binary").collect()) if pairs else []
    machines = {pairs[r["pair"]]: np.frombuffer(r["weights"]) for r in trained}
    return LanguageModel(languages, {p: machines.get(p, np.zeros(FEATURES + 1)) for p in pairs})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score (0 to 1).

    Only the text is used. A null text or one without letters is `und` with
    score 0. Repeated rows are predicted each for itself.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def predict(ids: list[int], texts: list[str]) -> dict[str, list]:
            found = [sent.value.predict(t) for t in texts]
            return {"doc_id": ids, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
        return predict

    return map_texts(docs, make, "doc_id bigint, lang_pred string, score double")

"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines on byte trigrams separate the families, one against
the rest, and within each family every pair of languages.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from opsight.functions.common import hash_unit
from opsight.llm.bytegrams import profile, support_vector

# Related languages by code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNDETERMINED = "und"


@F.arrow_udf(BinaryType())
def _profiles(text: pa.Array) -> pa.Array:
    return pa.array([profile(t.as_py()).tobytes() for t in text], pa.binary())


def _bytes(text: Column) -> Column:
    return F.lower(text).cast("binary")


class Model:
    """Machines by family and by pair of languages, as rows of one matrix."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        home = {lang: family for family, members in FAMILIES.items() for lang in members}
        found = sorted(set(languages))
        self.families: dict[str, list[str]] = {}
        for lang in found:
            self.families.setdefault(home.get(lang, lang), []).append(lang)
        family = np.array([home.get(x, x) for x in languages])
        self.names = list(self.families)
        machines = [support_vector(rows, family == name) for name in self.names] if len(self.names) > 1 else []
        self.pairs = [pair for members in self.families.values() for pair in combinations(members, 2)]
        for a, b in self.pairs:
            of = np.isin(languages, (a, b))
            machines.append(support_vector(rows[of], languages[of] == a))
        self.machines = np.array(machines, np.float32).reshape(len(machines), rows.shape[1] + 1)

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """Language and a confidence from 0 to 1."""
        margins = self.machines[:, :-1] @ row + self.machines[:, -1]
        sure = 1 / (1 + np.exp(-4 * margins.astype(np.float64)))
        of_family = sure[: len(sure) - len(self.pairs)]
        family = int(np.argmax(of_family)) if len(of_family) else 0
        members = self.families[self.names[family]]
        votes = dict.fromkeys(members, 0.0)
        for (a, b), chance in zip(self.pairs, sure[len(of_family) :]):
            if a in votes:
                votes[a] += chance
                votes[b] += 1 - chance
        best = max(members, key=votes.get)
        return best, float((of_family[family] if len(of_family) else 1.0) * (votes[best] / (len(members) - 1) if len(members) > 1 else 1.0))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = 4000) -> Model | None:
    """Train on at most ``rows`` labelled documents, equally many of each language, chosen by a hash of the id.

    Documents without language or letters are left out; None if nothing is left.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.rlike(text_col, F.lit(r"\p{L}")))
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    each = max(rows // len(counts), 1)
    draw, share = hash_unit("language", F.col(id_col)), F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.5 * each / n)])
    # A draw leaves about half as many again as wanted, which are then ranked.
    drawn = labelled.select(F.col(lang_col).alias("lang"), F.coalesce(draw, F.lit(0.0)).alias("draw"), _bytes(F.col(text_col)).alias("text"), F.col(id_col).alias("id"))
    drawn = drawn.where(F.col("draw") < share[F.col("lang")]).select("lang", "draw", "id", _profiles("text").alias("profile"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id", "profile"))
    sample = drawn.withColumn("place", place).where(F.col("place") <= each).orderBy("lang", "place").select("lang", "profile").toPandas()
    return Model(np.frombuffer(b"".join(sample["profile"]), np.float32).reshape(len(sample), -1), sample["lang"].to_numpy(str))


def predictions(text: Column, model: Model | None) -> Column:
    """Struct ``(lang_pred, score)`` for a text column.

    Texts that are null or have no letter, and all texts if there is no model, get
    ``und`` with score 0.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = (model.predict(profile(t.as_py())) if t.is_valid else (UNDETERMINED, 0.0) for t in texts)
        return pa.array([{"lang_pred": lang, "score": score} for lang, score in found], kind)

    return predict(F.when(F.rlike(text, F.lit(r"\p{L}")) & F.lit(model is not None), _bytes(text)))

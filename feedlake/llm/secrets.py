"""Secrets in texts: known shapes, and strings that look random.

Known shapes are assignments to names like ``password``, access keys and long hexadecimal
numbers. Any other long string is judged by two Markov models of characters, one
of random strings and one of ordinary identifiers, both trained from labelled samples. If the
first explains the string's character pairs better than the second by a margin that
ordinary samples don't reach, the string counts as a secret. The texts that are scanned play no part
in the training, so many secrets don't hide each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which they are listed at the same start.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Keys mix letters and digits; numbers and words in capitals aren't secrets.
MIXED = re.compile(r"[A-Za-z][^A-Za-z]*[0-9]|[0-9][^0-9]*[A-Za-z]")
#: Words that ordinary identifiers, file names and addresses are made of.
ORDINARY_WORDS = """
account address album archive author balance batch border browser build cache camera category change chapter child
class cloud collection column common compare contact context convert course create customer date delete detail dialog
discount document download driver element employee entry event export feature file folder format frame gallery general
graph handler height history host image index input invoice java kernel label layout library limit list location mail
market media memory method model monitor music network notes object online order owner page parent pattern person
photo player policy position price privacy product program property query queue record release request response review
route schedule school screen search select series service setting share shop site socket space stage state status
storage stream string style subscribe support system target team test theme thumbnail time tools total traffic
transfer tree university upload utility vector version view volume website width word world year
abteilung anzeige bericht bestellung bild datei einstellung ergebnis kunde nachricht rechnung seite strasse suche verein
annonce bibliotheque compte dossier ecole fichier ligne mairie nouvelle panier recherche utilisateur ville voyage
archivo ayuda biblioteca busqueda ciudad cuenta escuela fecha mensaje noticia pagina pedido proyecto usuario
""".split()
#: Share of ordinary sample strings that may reach the margin.
FALSE_RATE = 0.0005
ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each character pair, random against ordinary, and the margin a string must exceed."""

    ratio: np.ndarray
    margin: float

    def score(self, string: str) -> float:
        codes = np.frombuffer(string.encode("ascii", "replace"), dtype=np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def _pair_model(strings: list[str]) -> np.ndarray:
    counts = np.full((128, 128), 0.1)
    for string in strings:
        codes = np.frombuffer(string.encode("ascii", "replace"), dtype=np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def fit_randomness(random: list[str], ordinary: list[str]) -> RandomnessModel:
    """Train both models on labelled strings; the margin is what all but ``FALSE_RATE`` of the ordinary ones stay below."""
    model = RandomnessModel(_pair_model(random) - _pair_model(ordinary), 0.0)
    scores = [model.score(s) for s in ordinary]
    model.margin = max(0.2, float(np.quantile(scores, 1 - FALSE_RATE))) if scores else 0.2
    return model


def random_strings(n: int, seed: int = 5) -> list[str]:
    """``n`` strings of 16 to 48 characters drawn evenly from each of the alphabets that keys are written in."""
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list(ALPHABETS[i % len(ALPHABETS)]), draw.integers(16, 49))) for i in range(n)]


def ordinary_strings(n: int, seed: int = 6) -> list[str]:
    """``n`` identifiers as people write them: words joined in the usual ways, with numbers, dates and versions among them."""
    draw = np.random.default_rng(seed)
    styles = ("_".join, "-".join, "/".join, ".".join, "".join, lambda w: "".join(x.capitalize() for x in w), lambda w: "_".join(w).upper())
    found = []
    while len(found) < n:
        words = [ORDINARY_WORDS[i] for i in draw.integers(len(ORDINARY_WORDS), size=draw.integers(2, 6))]
        day = f"20{draw.integers(10, 40)}-{draw.integers(1, 13):02}-{draw.integers(1, 29):02}"
        version = ".".join(map(str, draw.integers(0, 20, size=3)))
        number = str(draw.integers(10 ** draw.integers(1, 7)))
        words.insert(draw.integers(len(words) + 1), (number, number, "", day, version)[draw.integers(5)])
        string = styles[draw.integers(len(styles))]([w for w in words if w])
        if len(string) >= 16:
            found.append(string)
    return found


def spans(text: str, model: RandomnessModel) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret in ``text``, in order. Random strings never overlap the others."""
    found = []
    low = text.lower()
    if any(name in low for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    strings = [(m.start(), m.end()) for m in STRING.finditer(text)]
    for start, end in strings:
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, start, end)]
    found.sort()
    starts, reach = [a for a, _, _ in found], list(accumulate((b for _, _, b in found), max))
    for start, end in strings:
        before = bisect_left(starts, end)
        free = not before or reach[before - 1] <= start
        if free and MIXED.search(text, start, end) and model.score(text[start:end]) > model.margin:
            found.append((start, 3, end))
    return sorted(found)


def _scan(model: RandomnessModel):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [spans(text or "", model) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in found],
                }
            )

    return scan


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text).

    ``spans`` lists kind, start and end (code points, end exclusive) by start. NULL and
    empty texts have none. Repeated rows each get a row.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _scan(model), "doc_id long, spans array<struct<kind string, start long, end long>>"
    )


def secret_report(spark, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_randomness(random_strings(4000), ordinary_strings(20_000))
    found = find_secrets(docs, model)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )

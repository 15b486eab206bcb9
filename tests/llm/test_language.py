import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_root
from wardflow.llm.language import _fit_levels, fit_languages, gram_keys, letters, with_language

SOUNDS = {"aa": "ka lo mi tu ra ne".split(), "bb": "schu ptz ghr ünd eck isch".split(), "cc": "eau oui très çon ille ène".split()}


def sentence(lang: str, seed: int, n: int = 30) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SOUNDS[lang], draw.integers(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_rejection(spark):
    rows = [(sentence(lang, seed), lang) for lang in SOUNDS for seed in range(80)]
    rows += [(None, "aa"), ("no label", None), ("123", "bb")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    unseen = [(sentence(lang, 1_000 + seed), lang) for lang in SOUNDS for seed in range(20)]
    odd = [(None, "und"), ("", "und"), ("12 !?", "und"), ("東京都千代田区" * 9, None), ((sentence("cc", 5) + " ") * 500, "cc")]
    docs = spark.createDataFrame([(t, lang, 7) for t, lang in unseen + odd], "text string, lang string, score int")
    found = with_language(docs, model).toPandas()
    known = found[found["lang"].notna()]
    assert (known["lang_pred"] == known["lang"]).all()
    assert found["score"].between(0, 1).all()
    assert not found["rejected"][:60].any() and found["rejected"][60:64].all()


def test_unknown_language_in_known_script_is_rejected_and_a_mix_of_known_ones_is_not(spark):
    known = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet").where("text is not null and lang is not null")
    model = fit_languages(known.where("lang <> 'fr'"))
    texts = {lang: [r.text[:200] for r in known.where(F.col("lang") == lang).orderBy("doc_id").limit(80).collect()] for lang in ("de", "en", "fr")}
    assert np.mean([model.predict(t)[2] for t in texts["fr"]]) > 0.9
    assert not any(model.predict(f"{a * 2} {b * 2}")[2] for a, b in zip(texts["de"], texts["en"]))


def test_languages_with_few_texts_are_learned(spark):
    rows = [(sentence("aa", i), f"single {i}") for i in range(40)]
    rows += [(sentence("bb", i, 300), "long") for i in range(3)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_characters=20)
    assert model.languages == sorted({lang for _, lang in rows})


def test_nothing_learned(spark):
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    row = with_language(spark.createDataFrame([("text",)], "text string"), model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


def test_probabilities_sum_to_one():
    codes = letters("the theme of the thesis is the other thing")
    grams = np.lib.stride_tricks.sliding_window_view(codes, 4)
    found = pd.Series(gram_keys(codes, 4)).value_counts()
    _, first = np.unique(gram_keys(codes, 4), return_index=True)
    counts = found[gram_keys(codes, 4)[first]].to_numpy()[:, None].astype(float)
    levels = _fit_levels(grams[first], counts)
    shortest = np.exp(levels[0].log_p[:, 0].astype(float)).sum()
    assert shortest < 1 and 1 - shortest < 0.2  # the rest is for characters never seen

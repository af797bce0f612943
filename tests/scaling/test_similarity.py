from knotwork.algorithms import similarity
from knotwork.plans.staging import staged
from tests.support import make_dataframe, rows


def test_singleton_band_keys_are_not_materialized(spark, monkeypatch):
    def spy_staged(df):
        staged_df = staged(df)
        assert staged_df.count() <= len(texts)
        return staged_df

    texts = [(f"{pow(7, n + 50, 2**127 - 1):x}",) for n in range(300)]
    texts.append((texts[5][0] + "z",))
    monkeypatch.setattr(similarity, "staged", spy_staged)
    monkeypatch.setattr(similarity, "_KEYS_PER_RANGE", 500, raising=False)
    result = similarity.near_duplicate_texts(
        make_dataframe(spark, texts, "text string")
    )
    assert rows(result, "text_a", "text_b") == [texts[5] + texts[-1]]
    assert similarity.near_duplicate_texts(
        make_dataframe(spark, [], "text string")
    ).isEmpty()

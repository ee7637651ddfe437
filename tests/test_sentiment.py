from hypothesis import given, settings
from hypothesis import strategies as st

import pymodel
from hotfeed.functions import sentiment as S


def score_rows(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = df.select("text", S.positive_hits("text").alias("p"), S.negative_hits("text").alias("n"),
                    S.sentiment_score("text").alias("s"), S.sentiment_label("text").alias("l"))
    return {r.text: (r.p, r.n, r.s, r.l) for r in out.collect()}


def test_builtin_examples(spark):
    got = score_rows(spark, ["This is great and good", "非常好 支持", "This is bad and terrible", "很差 不满",
                             "This is a topic", "关于天气的讨论"])
    assert got["This is great and good"][2] == 1
    assert got["非常好 支持"][3] == "POSITIVE"
    assert got["This is bad and terrible"][2] == -1
    assert got["很差 不满"][3] == "NEGATIVE"
    assert got["This is a topic"][2] == 0
    assert got["关于天气的讨论"][3] == "NEUTRAL"


def test_edge_cases(spark):
    cases = {
        None: (0, 0, 0), "": (0, 0, 0), "   ": (0, 0, 0),
        "good good bad": (2, 1, 1), "好好好 差": (1, 1, 0), "not good": (1, 0, 1), "不好": (1, 0, 1),
        "出差": (0, 1, -1), "不满意": (0, 1, -1), "dislike": (0, 1, -1),
        "goodness": (0, 0, 0), "good_day": (0, 0, 0), "good2": (0, 0, 0),
        "good-day": (1, 0, 1), "GOOD!": (1, 0, 1), "😀 love": (1, 0, 1),
        "很good啊": (1, 0, 1), "égood": (1, 0, 1), "great 差 骂": (1, 2, -1),
    }
    got = score_rows(spark, list(cases))
    for text, (p, n, s) in cases.items():
        assert got[text][:3] == (p, n, s), text


def test_regex_token_count_matches_split(spark):
    texts = ["good good bad", "GOOD!good", "likely like dislike", "x_good good_x good", "a.good.b",
             "hate—hate", "Good\tGOOD\ngood", "ǅgood", "İgood", "good" * 3, "sad SAD sAd", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for words in (S.POSITIVE_ENGLISH, S.NEGATIVE_ENGLISH):
        out = df.select(S.token_hits("t", words).alias("a"), S.token_hits_by_split("t", words).alias("b")).collect()
        assert all(r.a == r.b for r in out)


alphabet = st.sampled_from(list("good bad like dislike 好差支持不满 _-!2GOOD") + ["😀", "é", "很", " "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=alphabet, max_size=24), min_size=1, max_size=20))
def test_scores_match_plain_python(spark, texts):
    got = score_rows(spark, texts)
    for t in texts:
        p, n = pymodel.hits(t)
        assert got[t][:3] == (p, n, pymodel.score(t)), t


def test_custom_lexicon_split():
    lex = S.Lexicon.from_words(["Good", " ", "fans love it", "好消息", "café", "win"], ["BAD", "糟糕"])
    assert lex.positive_tokens == ("good", "win")
    assert lex.positive_substrings == ("好消息",)
    assert lex.negative_tokens == ("bad",)
    assert lex.negative_substrings == ("糟糕",)


def test_rated_label(spark):
    df = spark.createDataFrame([(" positive",), ("NEUTRAL",), ("neg",), (None,), ("negative ",)], "s string")
    got = [r[0] for r in df.select(S.normalize_rated_label("s")).collect()]
    assert got == ["POSITIVE", "NEUTRAL", None, None, "NEGATIVE"]

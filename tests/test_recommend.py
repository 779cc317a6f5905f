import numpy as np
import pandas as pd
import regex

from kestrel.plans import content, item_based
from kestrel.sources.tables import read_table


def _dense_tfidf(films: pd.DataFrame, stop: set[str]):
    docs = [[w for w in regex.findall(r"[\p{L}\p{Nd}_]{2,}", (o or "").lower()) if w not in stop]
            for o in films["overview"]]
    vocab = sorted({w for d in docs for w in d})
    index = {w: i for i, w in enumerate(vocab)}
    counts = np.zeros((len(films), len(vocab)))
    for i, d in enumerate(docs):
        for w in d:
            counts[i, index[w]] += 1
    n = len(films)
    df = (counts > 0).sum(axis=0)
    idf = np.log((1 + n) / (1 + df)) + 1
    raw = counts * idf
    norm = np.sqrt((raw ** 2).sum(axis=1))
    norm[norm == 0] = 1
    return vocab, df, idf, raw / norm[:, None]


def test_tfidf_and_vocabulary_match_dense_computation(spark, mid_dir):
    films = read_table(spark, mid_dir, "films").toPandas()
    vocab, df, idf, weights = _dense_tfidf(films, set(content.english_stop_words()))
    got_vocab = content.vocabulary(spark, mid_dir).toPandas().set_index("term").loc[vocab]
    assert len(got_vocab) == len(vocab)
    assert (got_vocab["document_frequency"].to_numpy() == df).all()
    assert np.allclose(got_vocab["idf"].to_numpy(), idf, rtol=1e-12)
    got = content.tfidf(spark, mid_dir).toPandas()
    rows, cols = np.nonzero(weights)
    assert len(got) == len(rows)
    pos = {m: i for i, m in enumerate(films["movie_id"])}
    term_pos = {t: j for j, t in enumerate(vocab)}
    want = weights[[pos[m] for m in got["movie_id"]], [term_pos[t] for t in got["term"]]]
    assert np.allclose(got["weight"].to_numpy(), want, rtol=1e-12)
    sq = got.assign(s=got["weight"] ** 2).groupby("movie_id")["s"].sum()
    assert np.allclose(sq.to_numpy(), 1.0)


def test_tokens_ignore_case_and_single_letters(spark):
    docs = spark.createDataFrame(
        [(1, "The Cat and THE cat; a b c dog_2 Éclair éCLAIR"), (2, None), (3, "")], "movie_id long, overview string")
    got = {(r["movie_id"], r["term"]): r["count"] for r in content.term_counts(docs, "movie_id", "overview").collect()}
    assert got == {(1, "cat"): 2, (1, "dog_2"): 1, (1, "éclair"): 2}


def test_nearest_films_match_brute_force_across_blocks(spark, mid_dir, out_dir):
    films = read_table(spark, mid_dir, "films").toPandas()
    _, _, _, weights = _dense_tfidf(films, set(content.english_stop_words()))
    scores = weights @ weights.T
    np.fill_diagonal(scores, 0)
    ids = films["movie_id"].to_numpy()
    want = []
    for i in range(len(ids)):
        cand = sorted(np.flatnonzero(scores[i] > 0), key=lambda j: (-round(scores[i, j], 10), ids[j]))[:10]
        want += [(ids[i], ids[j], r) for r, j in enumerate(cand, 1)]
    got = content.cosine_similarity(spark, mid_dir, block_size=128, out_dir=out_dir + "/nn").toPandas()
    assert sorted(zip(got["movie_id"], got["neighbour_id"], got["rank"])) == sorted(want)
    assert got["score"].max() <= 1 + 1e-12


def test_identical_overviews_score_one(spark):
    # Made-up overviews for the test.
    docs = spark.createDataFrame([(1, "red fox jumps"), (2, "red fox jumps"), (3, "blue whale"), (4, None)],
                                 "movie_id long, overview string")
    weights = content.tfidf_of(docs, "movie_id", "overview")
    got = content.nearest_by_weights(weights, "movie_id", k=5, block_size=1).toPandas()
    assert sorted(zip(got["movie_id"], got["neighbour_id"])) == [(1, 2), (2, 1)]
    assert np.allclose(got["score"], 1.0)


def test_content_recommend_scores_against_last_film_of_title(spark, mid_dir):
    films = read_table(spark, mid_dir, "films").toPandas()
    _, _, _, weights = _dense_tfidf(films, set(content.english_stop_words()))
    title = films.loc[films["overview"].fillna("").str.len() > 200, "title"].iloc[0]
    q = films.loc[films["title"] == title, "movie_id"].idxmax()
    s = weights @ weights[q]
    order = sorted([j for j in range(len(films)) if j != q and s[j] > 0],
                   key=lambda j: (-round(s[j], 10), films["movie_id"].iat[j]))[:10]
    got = content.content_recommend(spark, mid_dir, title).toPandas().sort_values("rank")
    assert list(got["movie_id"]) == [films["movie_id"].iat[j] for j in order]
    assert list(got["rank"]) == list(range(1, len(order) + 1))
    assert content.content_recommend(spark, mid_dir, "no such title").count() == 0


def _pandas_user_titles(films, ratings, min_count):
    joined = ratings.merge(films[["movie_id", "title"]], on="movie_id")
    left = films[["movie_id", "title"]].merge(ratings[["movie_id"]], on="movie_id", how="left")
    counts = left.groupby("title").size()
    kept = counts[counts > min_count].index
    return joined[joined["title"].isin(kept)].groupby(["user_id", "title"])["rating"].mean()


def test_user_item_ratings_and_correlations_match_pandas(spark, mid_dir):
    films = read_table(spark, mid_dir, "films").toPandas()
    ratings = read_table(spark, mid_dir, "film_ratings").toPandas()
    want = _pandas_user_titles(films, ratings, 60)
    got = item_based.user_item_ratings(spark, mid_dir, min_count=60).toPandas().set_index(["user_id", "title"])
    assert len(got) == len(want)
    assert np.allclose(got.loc[want.index, "rating"].to_numpy(), want.to_numpy())
    matrix = want.unstack("title")
    title = matrix.count().idxmax()
    corr = matrix.corrwith(matrix[title]).drop(title)
    overlap = matrix.notna().mul(matrix[title].notna(), axis=0).sum().drop(title)
    ok = corr.notna() & (overlap >= 2)
    expect = sorted(((-c, t) for t, c in corr[ok].items()))[:10]
    table = item_based.user_title_ratings(read_table(spark, mid_dir, "films"),
                                          read_table(spark, mid_dir, "film_ratings"), 60)
    got_rec = item_based.correlated_titles(table, title).toPandas().sort_values("rank")
    assert list(got_rec["title"]) == [t for _, t in expect]
    assert np.allclose(got_rec["corr"], [-c for c, _ in expect])
    search = item_based.title_search(spark, mid_dir, keyword=title[:4], min_count=60).toPandas()
    assert set(search["title"]) == {t for t in matrix.columns if title[:4] in t}

from obskit.llm.quality_rules import judge_documents


def test_a_careless_rule_is_outvoted_and_a_careful_one_is_not(spark):
    # Made-up texts, each of 60 different words.
    plain = [" ".join(f"w{i}x{j}yz" for j in range(60)) for i in range(300)]
    long_words = " ".join(f"extraordinarily{j}" for j in range(60))
    symbols = " ".join(f"word{j}#$" for j in range(60))
    both = " ".join(f"extraordinarily{j}#$" for j in range(60))
    docs = spark.createDataFrame(list(enumerate([*plain, long_words, symbols, both])), "doc_id long, text string")
    judged = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    assert all(judged[i]["kept"] for i in range(300))
    assert not any(r["base_failed"] for r in judged.values())
    assert [judged[i]["kept"] for i in (300, 301, 302)] == [True, False, False]
    assert judged[302]["good"] < judged[301]["good"] < judged[300]["good"] < judged[0]["good"]

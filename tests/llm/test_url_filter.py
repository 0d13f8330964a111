from cohortforge.llm.url_filter import judge_urls, train_url_model, with_host_and_path

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def test_parts_rules_and_model(spark):
    cases = [
        ("https://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://internet/", "internet", "/", None),
        ("x://net", "net", "", None),
        ("x://b.org/fr/1\n2#", "b.org", "/fr/1\n2", "org/fr/"),
        ("mailto:a", "", "", None),
        ("a://É.com?b://c.net/", "É.com", "", None),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/"),
        (None, "", "", None),
        ("", "", "", None),
    ]
    urls = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id int, url string")
    parts = with_host_and_path(urls, "url", ["page_id"])
    for r in judge_urls(parts, RULES).collect():
        assert (r.host, r.path, r.rule) == cases[r.page_id][1:]
        assert r.verdict == (dict(RULES).get(r.rule) or "allow")
    shown = [(f"shop{i}.com", "/casino/win" if i % 2 else "/news/today", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(shown, "host string, path string, blocked int")
    model = train_url_model(labelled)
    asked = spark.createDataFrame([("new.com", "/casino/roulette"), ("new.com", "/news/sports"), ("", "")], "host string, path string")
    verdicts = {r.path: r.verdict for r in judge_urls(asked, RULES, model).collect()}
    assert verdicts["/casino/roulette"] == "block" and verdicts["/news/sports"] == "allow"
    assert train_url_model(labelled.where("blocked = 1")) is None

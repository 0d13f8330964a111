import random
import re
import string

from rows import documents, prose

from cohortforge.llm.secrets import find_secrets, labelled_samples, pattern_spans, train_randomness

# All credentials here are made up for the tests.
KEY = "AKIA" + "ABCD1234" * 3


def test_patterns_take_leftmost_matches_and_drop_short_ones():
    text = f'Password = "abc.def1" token: token: abcdefgh api-key: x APIKEY:zzzzzz {KEY} {"0f" * 12} {"0f" * 11}é'
    got = [(text[a:b], kind) for a, b, kind in pattern_spans(text)]
    assert got == [('Password = "abc.def1', "assign"), ("APIKEY:zzzzzz", "assign"), (KEY, "access"), ("0f" * 12, "hex")]
    assert pattern_spans("ſecret: abcdefgh") == []


def test_models_find_random_strings_and_leave_words(spark):
    r = random.Random(5)
    made = lambda n: "".join(r.choices(string.ascii_letters + string.digits, k=n))
    known = [f"token={made(32)} {prose(i, 200)}" for i in range(40)]
    evidence = train_randomness(labelled_samples(documents(spark, [None, "", *known])))
    asked = [f"é {prose(i, 50)} {made(30)} {'information' * 3}" for i in range(50, 80)] + [None, ""]
    rows = find_secrets(documents(spark, asked), evidence, redacted="[removed]").collect()
    for row in rows:
        if asked[row.doc_id]:
            (span,) = row.secrets.spans
            value = row.text[span.start : span.end]
            assert span.kind == "random" and re.fullmatch("[A-Za-z0-9]{30}", value)
            assert row.secrets.clean_text == row.text.replace(value, "[removed]")
        else:
            assert row.secrets.spans == [] and row.secrets.clean_text == asked[row.doc_id]
    untaught = train_randomness(labelled_samples(documents(spark, asked).limit(0)))
    assert find_secrets(documents(spark, asked), untaught).where("size(secrets.spans) > 0").count() == 0


def test_rest_of_a_run_beside_a_pattern_is_judged(spark):
    r = random.Random(6)
    made = lambda n: "".join(r.choices(string.ascii_letters + string.digits, k=n))
    evidence = train_randomness(labelled_samples(documents(spark, [f"token={made(32)} {prose(i, 200)}" for i in range(40)])))
    asked = [f"see {KEY}/{made(40)} here", f"see {made(40)}/{KEY}/{made(40)} here", f"see {KEY}/{made(9)} here"]
    rows = find_secrets(documents(spark, asked), evidence, redacted="#").orderBy("doc_id").collect()
    assert [[s.kind for s in row.secrets.spans] for row in rows] == [["access", "random"], ["random", "access", "random"], ["access"]]
    assert [row.secrets.clean_text for row in rows[:2]] == ["see ## here", "see ### here"]


def test_ordinary_identifiers_stay_and_random_strings_of_any_length_go(spark):
    r, signs = random.Random(7), string.ascii_letters + string.digits
    evidence = train_randomness(labelled_samples(documents(spark, [f"token={''.join(r.choices(signs, k=32))} {prose(i, 200)}" for i in range(40)])))
    names = [
        "MAX_CONNECTION_TIMEOUT_SECONDS", "com/example/project/module/FileReader", "2024-01-15/2024-02-20", "state-of-the-art-approach",
        "-" * 20, "-" * 300, "=" * 40, "_" * 16, "=-" * 12, "getElementByClassNameAndId", "README_FOR_NEW_CONTRIBUTORS", "12345678901234567890",
        "usr/local/share/doc/python3", "internationalization", "2024_11_05_backup_final_version",
    ]
    found = find_secrets(documents(spark, names), evidence).where("size(secrets.spans) > 0").collect()
    assert [x.text for x in found] == []
    for kind in (signs, signs + "+/", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits):
        asked = ["".join(r.choices(kind, k=16 + i % 30)) for i in range(400)]
        assert find_secrets(documents(spark, asked), evidence).where("size(secrets.spans) > 0").count() >= 376

"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_random_strings,
    table,
)
from wattloom.llm import queries
from wattloom.llm.deobfuscation import normalise
from wattloom.llm.pii import (
    PII_TYPES,
    find_personal_data,
    redact_personal_data,
    find_spans,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(
            reversed_digits[::2]
            + extract_digits("".join(str(2 * digit) for digit in reversed_digits[1::2]))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_spans(pa.array([text]))[0]
    ]


def test_plain_spans_match_reference_patterns_in_random_contexts():
    fragments = [
        *"..@@+- (\né😀a",
        "0",
        "25",
        "256",
        "1.2.3",
        "a.b",
        "4111 1111",
        "11111111",
        "555 0100",
    ]
    fragments += [" dot ", " two ", "５"]
    texts = generate_random_strings(1, fragments, 30_000, 14)
    actual = [
        [span[:3] for span in spans if not span.disguised]
        for spans in find_spans(pa.array(texts))
    ]
    assert actual == [brute_force(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(PII_TYPES)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)example(.)org"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo.doe at example.org"),
        ("email", "jo&#64;example&#46;org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jо@еxаmple.org"),
        ("email", "jo\u200b@\u200bexample.org"),
        ("email", "jo arroba example punto org"),
        ("email", "jo point doe arobase example point fr"),
        ("email", "jo at example punkt de"),
        ("email", "jo@example dot co dot uk"),
        ("email", "jo . doe @ example . org"),
        ("email", "me [at] example [dot] it"),
        ("email", "jo." + "e" * 80 + " at example.org"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot four four"),
        ("ip", "١٩٢.٠.٢.٤٤"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏\u00a0𝟏𝟏𝟏𝟏‑𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one two oh two, five five five, oh one four two"),
        ("phone", "+49 drei null 55 FÜNF null eins vier zwei"),
    ],
)
def test_obfuscated_identifier_maps_to_exact_source_span(kind, disguise):
    prefix = "Zeile ﬁve 😀\nSüß ﬁsh, seven\u200b [dot] ways: "
    assert detect_pii(f"{prefix}{disguise} (ﬁn)") == [(kind, disguise)]


@pytest.mark.parametrize(
    "prose",
    [
        "Look at example.org for one or two hints.",
        "We met at noon. Then at 10.30, at the dot on the i.",
        "un deux trois, un " * 20,
        "Version 1.2.3.400 costs +1 500, order 4111 1111 1111 1112.",
        "The server at 300.1.2 dot 7 is down",
    ],
)
def test_no_false_positives_in_prose(prose):
    assert detect_pii(prose) == []


SENTENCES = """But at this point we stopped.
They met at some point in May.
He worked at the dot com company.
we arrived at noon . Then we ate
she left at dawn . it was cold
the shop opens at nine . net sales rose
Prices were at their lowest point in years.
Water is at boiling point at sea level.
Tempers were at breaking point by noon.
He fired at point blank range.
She served at match point to win.
Trade stalled at percentage point gains.
At one point it rained, and at that point we left.
Look at that dot on the map.
The cat pounced at red dot in vain.
Be there at five on the dot or stay home.
Investors laughed at every dot com pitch.
Read more at example dot com today.
Tickets are available at example dot org.
She worked at example dot com for years.
Find us at example dot net or call.
The trail starts at Point Reyes and ends at Dana Point in June.
lunch @ noon . Be there
sold 40 @ cost . no profit
Growth peaked at three point five percent.
Aim at each dot as it appears.
The curve bends at inflection point number two.
An diesem Punkt hörten wir auf.
Wir treffen uns um Punkt acht am Bahnhof.
Das ist der springende Punkt in der Sache.
Die Endung at und der Punkt davor gehören zu Österreich.
Sie sang live at Wembley . Punkt acht ging es los.
Ein ät oder Punkt im Namen ist nicht erlaubt.
Er kam um acht . Da war es dunkel.
Der Punkt ist , dass niemand kam . Ab morgen wird es besser.
Nun mach mal einen Punkt und setz dich.
Je suis sur le point de partir.
À quel point est ce grave ?
Tapez une arobase puis point de suspension.
Il faut écrire arobase et point en toutes lettres.
Le signe arobase sans point ne suffit pas.
Nous sommes arrivés à midi . Il pleuvait.
De ce point de vue, il a raison.
Le steak est cuit à point et le vin est bon.
Rendez vous au rond point de la gare.
Llegamos a las tres en punto de la tarde.
Hasta cierto punto es verdad.
Compró una arroba por punto de venta.
Escriba arroba y punto en minúsculas.
La arroba sin punto no sirve.
Desde mi punto de vista no hay problema.
Estaba a punto de salir . El tren ya se iba.
Pesaba media arroba . Es poco.
Se acabó, y punto final.""".splitlines()


def test_no_false_positives_on_words_for_at_and_dot():
    assert (
        len(SENTENCES) >= 50
        and [match for sentence in SENTENCES for match in detect_pii(sentence)] == []
    )


@pytest.mark.parametrize(
    "address", ["jo@example.org", "jo [at] example [dot] org", "jo at example dot org"]
)
@pytest.mark.parametrize(
    "around",
    ["mail {} . Thanks", "{} . de rien", "Thanks . {} point taken", "fair point {}"],
)
def test_email_span_excludes_surrounding_text(address, around):
    assert detect_pii(around.format(address)) == [("email", address)]


def test_reports_both_plain_span_and_enclosing_obfuscated_span():
    assert detect_pii("jоhn@example.org") == [
        ("email", "jоhn@example.org"),
        ("email", "hn@example.org"),
    ]


def test_normalised_offsets_map_to_source_in_order():
    source = "ﬁve\u200b [at] ７ two dot x"
    normalised, to_source = normalise(source)
    assert normalised == "5@7 2.x"
    source_fragments = [source[slice(*to_source(i, i + 1))] for i in range(7)]
    assert source_fragments == ["ﬁve", " [at] ", "７", " ", "two", " dot ", "x"]


def test_long_repetitive_inputs_take_linear_time():
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1." * 10**5,
        "+1" + " " * 10**6,
        "a@" * 10**5,
        "un " * 10**5,
    ]
    texts.append("0" * 9000 + ".1.2.3")
    assert [len(spans) for spans in find_spans(pa.array(texts))] == [
        0,
        0,
        25_000,
        0,
        0,
        0,
        1,
    ]


def test_redaction_changes_only_the_identifiers(spark):
    rows = [
        (None, None, "x"),
        (1, "Süß: jo [at] example [dot] org\nor +1 202 555 0142.", None),
        *[(2, "root@192.0.2.1 is one span", "y")] * 2,
        (3, "", "z"),
    ]
    docs = table(spark, "doc_id long, text string, pii_spans string", rows)
    assert collect_by_doc_id(redact_personal_data(docs), "text", "pii_spans") == [
        (None, "x"),
        ("Süß: [EMAIL]\nor [PHONE].", None),
        *[("[EMAIL] is one span", "y")] * 2,
        ("", "z"),
    ]
    result = find_personal_data(docs).withColumn("kinds", col("pii_spans.kind"))
    assert collect_by_doc_id(result, "kinds") == [
        [],
        ["email", "phone"],
        ["email", "ip"],
        ["email", "ip"],
        [],
    ]


def test_handles_edge_case_texts_and_empty_table(spark):
    assert collect_by_doc_id(
        find_personal_data(create_documents_df(spark, EDGE_CASE_TEXTS)), "pii_spans"
    ) == [[]] * len(EDGE_CASE_TEXTS)
    assert (
        redact_personal_data(create_documents_df(spark, [])).count()
        == find_personal_data(create_documents_df(spark, [])).count()
        == 0
    )


def test_query_matches_reference_patterns(spark, sample_dir):
    expected = []
    for spans in map(
        brute_force, collect_by_doc_id(queries.read_table(spark, sample_dir), "text")
    ):
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        expected.append(
            (
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    result = queries.personal_data_spans(spark, sample_dir)
    assert (
        collect_by_doc_id(
            result, *(f"n_{kind}" for kind in PII_TYPES), "base_sha256", "spans"
        )
        == expected
    )

"""Personal data in formats that the strict patterns miss."""

from __future__ import annotations

from cartwise.llm import personal_data

# All numbers, names and keys here are made up for the test.
PRIVATE = [
    ("phone", "Please call (415) 555-0134 before noon."),
    ("phone", "You reach the office at 415-555-0171 on weekdays."),
    ("phone", "Telefon: 030 5550199"),
    ("secret", 'api_key = "' + "a1B2c3D4e5" * 30 + '"'),
    ("secret", "password=Tr0ub4dorAnd3"),
    ("secret", 'password = "correcthorsebattery"'),
    ("secret", "We used ghp_" + "a1B2c3D4e5F6" * 3 + " for the build."),
]
HARMLESS = [
    "The meeting is on 2024-01-15 at noon.",
    "The secret: everyone likes cake.",
    "password = get_password(user)",
    "See ISBN 978-3-16-148410-1 for more.",
]


def test_other_formats_are_found_and_redacted(spark):
    texts = [text for _, text in PRIVATE] + HARMLESS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).cache()
    spans = {row.doc_id: [s.kind for s in row.spans] for row in found.collect()}
    assert [spans[i] for i in range(len(texts))] == [[kind] for kind, _ in PRIVATE] \
        + [[] for _ in HARMLESS]
    redacted = {row.doc_id: row.text for row in personal_data.redact(found).collect()}
    assert redacted[0] == "Please call [phone] before noon."
    assert redacted[4] == "[secret]"

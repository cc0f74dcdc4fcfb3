"""Phone numbers without a country code, identity papers and long IP addresses; all values are made up or reserved for examples."""

from __future__ import annotations

from shopfloor.llm import personal_data

FOUND = {
    "My SSN 123-45-6789, please keep it.": "My SSN <number>, please keep it.",
    "Call (202) 555-0143 today": "Call <number> today",
    "phone: 202-555-0143.": "phone: <number>.",
    "Ruf 0171 2345678 an": "Ruf <number> an",
    "passport number C01234567 expired": "passport number <number> expired",
    "host 2001:db8::8a2e:370:7334 is down": "host <number> is down",
    "host 2001:0db8:0000:0000:0000:8a2e:0370:7334.": "host <number>.",
    "call +1 (202) 555-0143 now": "call <phone> now",
}
ORDINARY = ["At 12:30:45 on 2024-01-02, and 10:15.", "It cost 1,234,567.89 or 12-15 euros.", "Flight AB123456 was late.", "Version 1.2.3, section 4.5.6, pages 100-200.",
            "In 1999-2004 about 300 000 people left.", "std::vector and a::b::c", "order 000-000-0000", "ISBN 978-3-16-148410-0"]


def test_values_are_found_and_ordinary_numbers_left_alone(spark):
    texts = [*FOUND, *ORDINARY, None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(table, personal_data.fit_span_model(table)).collect()}
    assert [clean[i] for i in range(len(texts))] == [*FOUND.values(), *ORDINARY, None, ""]

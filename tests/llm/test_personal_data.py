"""Tests for PII replacement. All names, addresses and numbers are synthetic or published format examples."""

from __future__ import annotations

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from alongside.llm import queries, surrogates
from alongside.llm.names import SCRIPTS
from alongside.llm.personal_data import replace_personal_data
from tests.llm.support import assert_no_python_udfs, documents, generate_text
from tests.support import collect_dicts, collect_sorted_tuples

LATIN, CYRILLIC, GREEK = SCRIPTS
TEXT_WITHOUT_PII = "Version 1.2.3.4.5 of 2024-02-28, 12:30:45, order 411111111111112. The Big Apple costs 3.50."
SAMPLE_TEXTS = {
    "mail": "Write to Jo.Doe7@mail.example.org. Or JO.DOE7@MAIL.EXAMPLE.ORG, иван@example.org",
    "phone": "+1 (202) 555-0143 or 202.555.0143, +44 20 7946 0958",
    "numbers": "4111 1111 1111 1111 is 4111111111111111; 078-05-1120; GB82 WEST 1234 5698 7654 32",
    "hosts": "192.0.2.17 +1 (202) 555-0143 198.51.100.7 2001:db8::8a2e:370 服务器192.0.2.17",
    "names": "Dear Mary Smith, meet Dr. John Smith-Okafor. Smith's aunt likes Mary. Smithy stays.",
    "again": "Mrs Smith",
    "scripts": "Анна Петрова и Γιώργος Παπαδόπουλος",
    "capitals": "Jane McBride Strauß, signed JANE MCBRIDE STRAUSS",
    "unlisted": "Mrs Zelda, Mr Ottavio, Анна Сергеевна Петрова, Иван Павлович",
    "clean": TEXT_WITHOUT_PII,
    "mixed": f"{TEXT_WITHOUT_PII} 192.0.2.17",
    "long": f"{generate_text(1, 100_000)} {'1' * 50_000} {'a.' * 50_000} 192.0.2.17",
    "null": None,
    "empty": "",
}


@pytest.fixture(scope="module")
def replaced(spark):
    docs_df = documents(
        spark,
        [(None, text, name) for name, text in SAMPLE_TEXTS.items()] * 2,
        "name string",
    )
    result_df = replace_personal_data(docs_df, "made-up key")
    assert result_df.columns == docs_df.columns
    assert_no_python_udfs(result_df)
    rows = collect_sorted_tuples(result_df, "name", "text")
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(SAMPLE_TEXTS)
    return dict(rows)


def shape(text):
    return re.sub("[а-я]", "я", re.sub("[a-z]", "a", re.sub(r"\d", "0", text.lower())))


def test_non_pii_text_is_unchanged(replaced):
    assert [replaced[name] for name in ("clean", "null", "empty")] == [
        TEXT_WITHOUT_PII,
        None,
        "",
    ]
    surrogate_ip = replaced["hosts"].split()[0]
    assert all(
        replaced[name] == SAMPLE_TEXTS[name].replace("192.0.2.17", surrogate_ip)
        for name in ("mixed", "long")
    )


def test_email_and_ip_surrogates_preserve_format_and_match_across_variants(replaced):
    assert (
        shape(replaced["mail"]) == shape(SAMPLE_TEXTS["mail"])
        and "example" not in replaced["mail"].lower()
    )
    email, uppercase_email, _ = re.findall(r"(?i)\S+@\S+\.org", replaced["mail"])
    assert email.upper() == uppercase_email
    first_ipv4, *_, second_ipv4, ipv6, chinese_text = replaced["hosts"].split()
    assert (shape(first_ipv4), shape(second_ipv4), chinese_text) == (
        "000.0.0.00",
        "000.00.000.0",
        f"服务器{first_ipv4}",
    )
    assert not {first_ipv4, second_ipv4, ipv6} & set(SAMPLE_TEXTS["hosts"].split())


def test_phone_surrogates_preserve_country_code_and_format(replaced):
    assert re.fullmatch(
        r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or \1\.\2\.\3, \+44 \d\d \d{4} \d{4}",
        replaced["phone"],
    )
    assert "555-0143" not in replaced["phone"] and "7946 0958" not in replaced["phone"]
    assert replaced["phone"][:17] in replaced["hosts"]


def test_check_digits_are_valid(replaced):
    assert shape(replaced["numbers"]) == shape(SAMPLE_TEXTS["numbers"])
    spaced_card, card, ssn, iban = re.split(
        "is|;", replaced["numbers"].replace(" ", "")
    )
    assert (
        spaced_card == card != "4111111111111111"
        and card[0] == "4"
        and ssn != "078-05-1120"
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert "12345698765432" not in iban


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"Dear (\w+) (\w+), meet Dr\. (\w+) \2-(\w+)\. \2's aunt likes \1\. Smithy stays\."
    female_name, surname, male_name, second_surname = re.fullmatch(
        pattern, replaced["names"]
    ).groups()
    assert (
        female_name in LATIN.female.split()
        and male_name in LATIN.male.split()
        and surname != second_surname
    )
    assert not {female_name, surname, male_name, second_surname} & {
        "Mary",
        "Smith",
        "John",
        "Okafor",
    }
    assert replaced["again"] == f"Mrs {surname}"
    female_name, male_name = re.fullmatch(
        r"(\w+) [А-Я][а-я]+ова и (\w+) [Α-Ω][α-ω]+όπουλος", replaced["scripts"]
    ).groups()
    assert female_name in CYRILLIC.female.split() and male_name in GREEK.male.split()
    assert set(replaced["scripts"].split()) & set(SAMPLE_TEXTS["scripts"].split()) == {
        "и"
    }


def test_uppercase_name_maps_to_same_surrogate(replaced):
    name, uppercase_name = replaced["capitals"].split(", signed ")
    assert name.upper() == uppercase_name and not set(name.split()) & set(
        SAMPLE_TEXTS["capitals"].replace(",", "").split()
    )


def test_unlisted_names_preserve_gendered_suffixes(replaced):
    assert re.fullmatch(
        r"Mrs \w+a, Mr \w+o, \w+ \w+евна \w+ова, \w+ \w+ович", replaced["unlisted"]
    )
    assert set(replaced["unlisted"].split()) & set(
        SAMPLE_TEXTS["unlisted"].split()
    ) == {"Mrs", "Mr"}


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(
    spark, monkeypatch
):
    monkeypatch.setattr(surrogates, "ATTEMPTS_IN_FORMAT", 2)
    original_ips = [".".join(str(number)) for number in range(1111, 6000)]
    surrogate_ips = {
        text
        for (text,) in collect_sorted_tuples(
            replace_personal_data(documents(spark, enumerate(original_ips)), "key"),
            "text",
        )
    }
    assert len(surrogate_ips) == len(original_ips) and not surrogate_ips & set(
        original_ips
    )


def test_surrogates_are_deterministic_per_key(spark, replaced):
    docs_df = documents(spark, [(1, SAMPLE_TEXTS["phone"])])
    assert collect_sorted_tuples(
        replace_personal_data(docs_df, "made-up key"), "text"
    ) == [(replaced["phone"],)]
    assert collect_sorted_tuples(
        replace_personal_data(docs_df, "another key"), "text"
    ) != [(replaced["phone"],)]
    expected = hmac.new(hashlib.sha256(b"key").digest(), b"text", "sha256").hexdigest()
    assert collect_sorted_tuples(
        spark.range(1).select(surrogates.keyed_digest("key", F.lit("text")))
    ) == [(expected,)]


def test_handles_empty_table(spark):
    assert replace_personal_data(documents(spark, []), "key", report="spans").isEmpty()


def test_query_replaces_exactly_the_reference_regex_matches(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    original_texts = dict(
        collect_sorted_tuples(
            queries.table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    result_rows = collect_dicts(queries.pii_surrogates(spark, data_dir))
    assert len(result_rows) == len(original_texts) and any(
        row["n_replaced"] for row in result_rows
    )
    for row in result_rows:
        pii_values = pii_pattern.findall(original_texts[row["doc_id"]])
        assert pii_pattern.split(row["text"]) == pii_pattern.split(
            original_texts[row["doc_id"]]
        )
        assert row["n_replaced"] == len(pii_values) and not any(
            value in row["text"] for value in pii_values
        )

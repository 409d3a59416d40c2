"""Tests for secret detection and redaction. All credentials are fake."""

import base64
import bz2
import gzip
import io
import lzma
import random
import re
import zipfile
import zlib
from urllib.parse import quote

import numpy as np
import pytest
import zstandard

from loanbook.llm import secret_scan
from loanbook.llm.secret_scan import find_secrets, redact_secrets, with_secrets
from tests.llm.corpus import collect_by_key, documents, generate_text
from tests.support import physical_plan

KEY = "AKIA" + "MADEUP00" * 2
PASSWORD = "password=not-real"
COMPRESSORS = {
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def in_base64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "base64": in_base64,
    "gzip": lambda text: in_base64(gzip.compress(text.encode())),
}


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(spans)
    ]


def test_plaintext_findings_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "Secret",
        "API_key",
        "to\u212aen",
        "=",
        "=",
        ": ",
        "'",
        " ",
        "abc",
    ]
    parts += ["0a1b2c3d4e5f", "AKIA", "Z9" * 4, "😀"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1_500)] + [
        "token=token: abcdefgh"
    ]
    scanned = collect_by_key(with_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            finding[:3] for finding in scanned[doc_id].secrets if not finding.encodings
        ] == reference_spans(text), text


def test_decodes_nested_encodings_and_reports_source_offsets():
    rng = random.Random(2)
    for _ in range(150):
        encoded = rng.choice([KEY, PASSWORD])
        for name in rng.choices(list(ENCODERS), k=rng.randint(1, 4)):
            encoded = ENCODERS[name](encoded)
        assert (5, 5 + len(encoded)) in [
            finding[1:3] for finding in find_secrets(f"😀 é\n {encoded} after")
        ]


@pytest.mark.parametrize("name", COMPRESSORS)
def test_detects_secret_in_compressed_data(name):
    blob = in_base64(
        COMPRESSORS[name](f"{'some settings ' * 9}{KEY} {KEY[:9]}".encode())
    )
    assert ("access", 2, 2 + len(blob), ("base64", name)) in find_secrets(f"x {blob} y")


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        ("see ?a=b%20c&", "api%5Fkey%3Dnot%2Dreal", "&next"),
        ('{\\"', 'token\\": \\"not-real', '\\"}'),
        ("", "pass\u200bword \uff1d &#110;ot-real", " x"),
        ("path/", in_base64(KEY), ""),
        ("?note=", "password+%3D+not-real", "&next"),
        ("?note=", quote("\uff50ass\u200bword=not-real"), "&next"),
    ],
)
def test_span_covers_only_encoded_secret(before, secret, after):
    assert [finding[1:3] for finding in find_secrets(before + secret + after)] == [
        (len(before), len(before + secret))
    ]


def test_detects_secret_across_wrapped_lines():
    blob = base64.encodebytes(f"{'x' * 50} {KEY} {'y' * 90}".encode()).decode()
    ((kind, start, end, _),) = find_secrets(blob)
    assert kind == "access" and "\n" in blob[start:end] and end - start < 32


def test_detects_secret_across_indented_lines():
    blob = base64.encodebytes(f"{'x' * 50} {KEY} {'y' * 90}".encode()).decode()
    assert [
        finding.kind
        for finding in find_secrets("data: |\n  " + blob.replace("\n", "\n  "))
    ] == ["access"]


def test_reports_separate_span_per_zip_member():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in {
            "notes.txt": "nothing here",
            "a.env": PASSWORD,
            "b.env": KEY,
        }.items():
            archive.writestr(name, f"{'some settings ' * 9}{text}")
    password, key = find_secrets(in_base64(buffer.getvalue()))
    assert (password.kind, key.kind, key.encodings) == (
        "assign",
        "access",
        ("base64", "zip"),
    )
    assert 0 < password.start < key.start < key.end


def test_detects_secret_in_raw_deflate_stream():
    blob = quote(
        in_base64(zlib.compress(f"{'some settings ' * 9}{KEY}".encode(), wbits=-15)),
        safe="",
    )
    assert ("access", "deflate") in [
        (finding.kind, finding.encodings[-1])
        for finding in find_secrets(f"?request={blob}")
    ]


@pytest.mark.parametrize("name", ["gzip", "zlib", "xz"])
def test_detects_secret_despite_invalid_checksum(name):
    # Deliberately corrupt the last bytes of the stream.
    corrupted = (
        COMPRESSORS[name](f"{generate_text(random.Random(4), 5_000)} {KEY} .".encode())[
            :-4
        ]
        + b"\xff" * 4
    )
    assert ("access", ("base64", name)) in [
        (finding.kind, finding.encodings)
        for finding in find_secrets(in_base64(corrupted))
    ]


def test_no_false_positives_on_random_payloads():
    rng = random.Random(5)
    assert (
        find_secrets(
            " ".join(
                in_base64(rng.randbytes(rng.randint(12, 90))) for _ in range(5_000)
            )
        )
        == []
    )


def test_detects_secret_in_base64_encoded_utf16():
    ((kind, _, _, encodings),) = find_secrets(
        in_base64(f"run with {KEY} now".encode("utf-16"))
    )
    assert (kind, encodings) == ("access", ("base64", "unicode"))


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer, _):
        yield layer.unwrapped(
            "mirror", layer.text[::-1], np.array([0]), np.array([len(layer.text) - 1])
        )

    monkeypatch.setattr(secret_scan, "inner_layers", reverse_layer)
    assert find_secrets(KEY[::-1]) == [("access", 0, 20, ("mirror",))]


def test_reports_decompression_bomb_as_unscanned():
    bomb = in_base64(bz2.compress(bytes(3 * 10**7)))
    assert [
        finding.kind for finding in find_secrets(f"{bomb} {ENCODERS['gzip'](KEY)}")
    ] == ["unscanned", "access"]


def test_redaction_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, f"{long_text} {KEY}"),
        (4, f"a token={'ab' * 15} b {in_base64(KEY)}"),
        (5, "clean"),
    ]
    docs = documents(spark, [*rows, rows[-1]], ["secrets"]).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted = redact_secrets(docs, length_column="n_chars")
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_key(redacted).items()
    } == {
        1: (None, -1),
        2: ("", -1),
        None: (f"{long_text} [REDACTED]", len(long_text) + 11),
        4: ("a [REDACTED] b [REDACTED]", 25),
        5: ("clean", -1),
    }
    assert (
        redacted.dtypes == docs.dtypes
        and redacted.count() == 6
        and "Exchange" not in physical_plan(redacted)
    )
    assert (
        with_secrets(redacted).filter("size(secrets) > 0").collect()
        == with_secrets(docs.limit(0)).collect()
        == []
    )

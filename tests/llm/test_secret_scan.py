import base64
import json

from encore.llm import secret_scan
from tests.llm.conftest import make_docs


def der(tag, content):
    size = len(content).to_bytes(2, "big")
    return bytes([tag]) + (bytes([len(content)]) if len(content) < 128 else b"\x82" + size) + content


# Credentials made up for the test; none was ever valid.  The bytes only have the layout of keys.
number = lambda size: der(2, bytes(i % 127 + 1 for i in range(size)))
field = lambda content: len(content).to_bytes(4, "big") + content
OID = der(6, bytes.fromhex("2a864886f70d010101")) + der(5, b"")
RSA = der(0x30, der(2, b"\0") + number(128) + der(2, b"\1\0\1") + number(128) + number(64) * 5)
EC = der(0x30, der(2, b"\1") + der(4, bytes(32)) + der(0xA0, der(6, bytes(8))) + der(0xA1, der(3, bytes(66))))
PUBLIC_SSH = field(b"ssh-ed25519") + field(bytes(range(32)))
PRIVATE = {
    "pkcs1": RSA, "ec": EC, "dsa": der(0x30, der(2, b"\0") + number(20) * 5),
    "pkcs8": der(0x30, der(2, b"\0") + der(0x30, OID) + der(4, RSA)),
    "pkcs8 ed25519": der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2b\x65\x70")) + der(4, der(4, bytes(32)))),
    "encrypted": der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")) + der(0x30, b"")) + der(4, bytes(200))),
    "openssh": b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(PUBLIC_SSH)
               + field(bytes(136))}
PUBLIC = {
    "pkcs1 public": der(0x30, number(128) + der(2, b"\1\0\1")),
    "public key": der(0x30, der(0x30, OID) + der(3, b"\0" + der(0x30, number(128) + der(2, b"\1\0\1")))),
    "certificate": der(0x30, der(0x30, der(0xA0, der(2, b"\2")) + number(16) + der(0x30, OID) + der(0x30, b""))
                       + der(0x30, OID) + der(3, b"\0" + bytes(128))),
    "signature": der(0x30, number(32) + number(32)),
    "digest": der(0x30, der(0x30, der(6, bytes.fromhex("608648016503040201")) + der(5, b"")) + der(4, bytes(32))),
    "ssh": PUBLIC_SSH}
KEY = base64.b64encode(RSA).decode()
SSH = base64.b64encode(PUBLIC_SSH).decode()
HEADER = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
SIGNED = f"{HEADER}.eyJzdWIiOiIxIn0.c2lnbmF0dXJl"


def kinds(text):
    return [(secret_scan.KINDS[k], text[s:e]) for s, k, e in secret_scan.find_secrets(text)]


def test_patterns():
    assert kinds('é Password = "hunter2!"') == [("assign", 'Password = "hunter2')]
    assert kinds("token: abc") == [] and kinds("token:token=abcdef") == [("assign", "token:token=abcdef")]
    assert kinds("AKIA" + "A1" * 8) == [("access", "AKIA" + "A1" * 8)] and kinds("AKIA" + "A" * 15) == []
    assert kinds("x" + "0f" * 12) == [("hex", "0f" * 12)]


def test_structure_confirms_encoded_keys():
    lines = "\n".join(KEY[i:i + 64] for i in range(0, len(KEY), 64))
    assert kinds(f"a {lines}\nThe end") == [("key", lines)]
    assert kinds(f"see {SIGNED} there") == [("signed", SIGNED)]
    assert kinds("M" + "wxyz" * 20) == [] and kinds("eyJhYmNkZWZnaA.abc.def") == []


def test_only_private_keys_are_secret():
    for name, data in PRIVATE.items():
        packed = base64.b64encode(data).decode()
        lines = "\n".join(packed[i:i + 64] for i in range(0, len(packed), 64))
        assert kinds(f"{name}\n{lines}\n") == [("key", lines)], name
        assert ("key", data.hex().upper()) in kinds(f"{data.hex().upper()} {name}"), name
        for cut in range(len(data)):
            assert secret_scan.der_key_size(data[:cut]) is None and secret_scan.openssh_key_size(data[:cut]) is None
    for name, data in PUBLIC.items():
        packed = base64.b64encode(data).decode()
        for text in (f"{name}\n{packed}\n", data.hex(), data.hex().upper()):
            assert "key" not in dict(kinds(text)), name


def test_keys_inside_yaml_and_json():
    lines = [KEY[i:i + 64] for i in range(0, len(KEY), 64)]
    for line_break in ("\n    ", "\r\n\t", "\\n", "\\r\\n", "\\\\n"):
        key = line_break.join(lines)
        text = f"key: -----BEGIN PRIVATE KEY-----{line_break}{key}{line_break}-----END PRIVATE KEY-----"
        assert kinds(text) == [("key", key)]
        assert secret_scan.mask_secrets(text) == text.replace(key, secret_scan.MASK)
    assert kinds(f"ssh-ed25519 {SSH}\n  more") == []
    assert kinds("x" * 30 + f"\n  {KEY}") == [("key", KEY)]


def test_spans_and_redaction(spark, no_docs):
    docs = make_docs(spark, [(1, None), (2, ""), (3, f"x {SIGNED} y"), (4, "secret=abcdefgh" * 2), (4, "plain")])
    found = [(r.doc_id, len(r.secrets)) for r in secret_scan.secret_spans(docs).collect()]
    assert found == [(1, 0), (2, 0), (3, 1), (4, 1), (4, 0)]
    assert [r.text for r in secret_scan.redact_secrets(docs).collect()] == [
        None, "", "x [secret] y", "[secret]", "plain"]
    assert secret_scan.secret_spans(no_docs).count() == 0

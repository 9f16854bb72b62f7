import base64
import json
import textwrap

import pytest

from obskit.llm.secret_scan import MASK, masked


def _der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# All keys here are made up for the test.
KEYS = [_der(0x30, _der(2, b"\0") + _der(0x30, b"\x06\x03abc") + _der(4, bytes(i % 251 for i in range(n)))) for n in (40, 200, 201, 202, 1200)]


@pytest.mark.parametrize("key", KEYS)
def test_private_keys_in_files_settings_and_wrapped_lines(key):
    plain = base64.b64encode(key).decode()
    lines = "\n".join(textwrap.wrap(plain, 64))
    pem = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
    assert masked(json.dumps({"private_key": pem})) == json.dumps({"private_key": MASK + "\n"})
    assert masked(json.dumps({"private_key": pem}).replace("/", "\\/")) == json.dumps({"private_key": MASK + "\n"})
    assert masked(json.dumps({"a": "x\n" + plain})) == json.dumps({"a": "x\n" + MASK})
    file = base64.b64encode(pem.encode()).decode()
    assert masked(f"tls.key: {file}\nkind: x y") == f"tls.key: {MASK}\nkind: x y"
    assert masked("\n  ".join(["data:", *textwrap.wrap(file, 76)]) + "\n\nend") == f"data:\n  {MASK}\n\nend"
    for width in (64, 76):
        assert masked("see\n" + "\r\n".join(textwrap.wrap(plain, width)) + "\n\nand more") == f"see\n{MASK}\n\nand more"


def test_other_base64_stays():
    certificate = base64.b64encode(_der(0x30, _der(0x30, bytes(300)) + _der(3, bytes(64)))).decode()
    pem = f"-----BEGIN CERTIFICATE-----\n{certificate}\n-----END CERTIFICATE-----"
    for text in (pem, json.dumps(pem), base64.b64encode(pem.encode()).decode(), "\n".join(textwrap.wrap(certificate, 64))):
        assert masked(text) == text

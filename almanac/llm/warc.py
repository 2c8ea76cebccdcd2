"""Web archives: WARC 1.1 records in Zstandard frames that share a dictionary.

An archive starts with a skippable frame that holds the dictionary; each further frame is one
record. So archives can be cut between any two records, and readers need no other file."""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
VERSIONS = ("WARC/1.1", "WARC/1.0")
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes that the reader takes from a file, and bytes that it hands to the decoder, at once.
_READ, _FEED = 1 << 20, 1 << 14


class Record(NamedTuple):
    """A record read from an archive. For a revisit, payload_bytes is the length of the payload
    that it refers to. problem says what is wrong with a record, and is null if nothing is."""

    record_id: str | None = None
    record_type: str | None = None
    target_uri: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    problem: str | None = None


def digest(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


class ArchiveWriter:
    """Writes records to ``file``, each as a frame of its own."""

    def __init__(self, file: BinaryIO, dictionary: bytes | None):
        self.file, self.written = file, 0
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        if dictionary:
            self._put(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)

    def _put(self, content: bytes) -> None:
        self.file.write(content)
        self.written += len(content)

    def page(self, record_id: str, uri: str | None, payload: bytes, same_as: str | None = None) -> None:
        """Write a page as it was served; with ``same_as``, the id of the response that has the same
        payload, write a revisit without it. A page without an address is named by its id."""
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = head if same_as else head + payload
        fields = {
            "WARC-Type": "revisit" if same_as else "response",
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(uri, safe="!#$%&'()*+,/:;=?@[]~") if uri else record_id,
            "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "WARC-Block-Digest": f"sha1:{digest(block)}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if same_as:
            fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": f"<{same_as}>"}
        lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        self._put(self.compressor.compress(f"{VERSIONS[0]}\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"))


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Read the records of an archive one by one. A record that breaks the format is returned with
    its problem; what follows a frame that can't be decoded can't be read, and isn't."""
    head = file.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    shared, waiting = None, head
    if magic == DICTIONARY_MAGIC:
        content, waiting = file.read(size), b""
        if len(content) < size:
            yield Record(problem="the dictionary is cut off")
            return
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        shared = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    frame, parts, started = decompressor.decompressobj(), [], False
    while chunk := waiting or file.read(_READ):
        waiting, view, at = b"", memoryview(chunk), 0
        while at < len(view):
            piece = view[at : at + _FEED]
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                yield Record(problem=f"a frame can't be decoded: {error}")
                return
            at, started = at + len(piece), True
            if frame.eof:
                at -= len(frame.unused_data)
                yield parsed(b"".join(parts))
                frame, parts, started = decompressor.decompressobj(), [], False
    if started:
        yield Record(problem="the last frame is cut off")


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parsed(content: bytes) -> Record:
    """Read one record and check its version, headers, lengths and digests."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = _fields(lines)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    record = Record(bare("warc-record-id"), fields.get("warc-type"), bare("warc-target-uri"), bare("warc-refers-to"))
    if version not in VERSIONS:
        return record._replace(problem="not a WARC record")
    missing = [n for n in ("warc-record-id", "warc-type", "warc-date", "content-length") if not fields.get(n)]
    if missing:
        return record._replace(problem=f"missing: {', '.join(missing)}")
    if not fields["content-length"].isascii() or not fields["content-length"].isdigit():
        return record._replace(problem="the length is no number")
    length = int(fields["content-length"])
    block = rest[:length]
    if rest[length:] != b"\r\n\r\n" or len(block) < length:
        return record._replace(problem="the length is wrong")
    if _differs(fields.get("warc-block-digest"), block):
        return record._replace(problem="the block's digest is wrong")
    payload, size = block, length
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(http.decode("latin-1").split("\r\n")[1:]).get("content-length", "")
        size = int(stated) if stated.isascii() and stated.isdigit() else len(payload)
    stated_digest = fields.get("warc-payload-digest")
    if record.record_type == "revisit":
        return record._replace(payload_digest=_bare_digest(stated_digest), payload_bytes=size)
    if size != len(payload):
        return record._replace(problem="the payload's length is wrong")
    if _differs(stated_digest, payload):
        return record._replace(problem="the payload's digest is wrong")
    return record._replace(payload_digest=_bare_digest(stated_digest) or digest(payload), payload_bytes=size, payload=payload)


def _bare_digest(stated: str | None) -> str | None:
    return stated.partition(":")[2] if stated else None


def _differs(stated: str | None, content: bytes) -> bool:
    """Whether a stated SHA-1 digest isn't that of ``content``; others aren't checked."""
    return bool(stated) and stated.lower().startswith("sha1:") and _bare_digest(stated).upper() != digest(content)

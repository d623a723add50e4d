"""The shard format: each record is an 8-byte little-endian length and a `tf.Example` payload.

Unlike TFRecord, the format has no checksums. Payloads are serialized with the protobuf runtime,
so TensorFlow is not required.
"""

from collections.abc import Iterator
from typing import BinaryIO

from google.protobuf.descriptor_pb2 import FileDescriptorProto
from google.protobuf.message import DecodeError, Message
from google.protobuf.message_factory import GetMessages
from google.protobuf.text_format import Parse

HEADER_BYTES = 8

# Names of the two features that a summarization trainer reads.
ARTICLE_FEATURE = "article"
ABSTRACT_FEATURE = "abstract"

# The public tf.Example schema. The feature map is declared as repeated entries, matching its wire
# format. This makes serialization order deterministic and allows entries with unknown fields.
_SCHEMA = """
name: "example.proto"  syntax: "proto3"
message_type { name: "BytesList"
  field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList"
  field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List"
  field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type { name: "Feature"  oneof_decl { name: "kind" }
  field { name: "bytes_list" number: 1 type_name: "BytesList" oneof_index: 0 }
  field { name: "float_list" number: 2 type_name: "FloatList" oneof_index: 0 }
  field { name: "int64_list" number: 3 type_name: "Int64List" oneof_index: 0 } }
message_type { name: "Entry"
  field { name: "key" number: 1 type: TYPE_STRING }
  field { name: "value" number: 2 type_name: "Feature" } }
message_type { name: "Features"
  field { name: "feature" number: 1 label: LABEL_REPEATED type_name: "Entry" } }
message_type { name: "Example"
  field { name: "features" number: 1 type_name: "Features" } }
"""


class ShardCorruption(Exception):
    """A corrupt record in a shard. Without checksums, the rest of the file cannot be trusted."""

    def __init__(self, status: str, offset: int) -> None:
        super().__init__(status, offset)
        self.status, self.offset = status, offset


class ExampleCodec:
    """Encodes and decodes records. Picklable for tasks, as the message class is built lazily."""

    def __init__(self) -> None:
        self._message_class: type[Message] | None = None

    def __reduce__(self) -> tuple:
        return type(self), ()

    def encode(self, article: bytes, abstract: bytes) -> bytes:
        """Serialize an example containing only the article and abstract features."""
        example = self._new_example()
        for name, text in ((ABSTRACT_FEATURE, abstract), (ARTICLE_FEATURE, article)):
            example.features.feature.add(key=name).value.bytes_list.value.append(text)
        return example.SerializeToString()

    def records(
        self, stream: BinaryIO, start: int, end: int
    ) -> Iterator[tuple[bytes, dict]]:
        """Yield the payload and feature dict of each record in a byte range.

        Raises:
            ShardCorruption: at the first corrupt record.
        """
        stream.seek(start)
        while start < end:
            header = stream.read(HEADER_BYTES)
            if len(header) < HEADER_BYTES:
                raise ShardCorruption("cut_header", start)
            length = int.from_bytes(header, "little", signed=True)
            if length < 0:
                raise ShardCorruption("bad_length", start)
            if length > end - start - HEADER_BYTES:
                raise ShardCorruption("cut_payload", start)
            payload, example = stream.read(length), self._new_example()
            try:
                example.ParseFromString(payload)
            except (DecodeError, UnicodeDecodeError):
                raise ShardCorruption("bad_payload", start) from None
            yield payload, {
                entry.key: entry.value for entry in example.features.feature
            }
            start += HEADER_BYTES + length

    def _new_example(self) -> Message:
        if self._message_class is None:
            self._message_class = GetMessages([Parse(_SCHEMA, FileDescriptorProto())])[
                "Example"
            ]
        return self._message_class()


def frame_record(payload: bytes) -> bytes:
    """Prefix a payload with its length header."""
    return len(payload).to_bytes(HEADER_BYTES, "little") + payload


def first_bytes(features: dict, name: str) -> bytes | None:
    """Return the first bytes value of a feature, or None if there is none."""
    values = features[name].bytes_list.value if name in features else ()
    return values[0] if values else None

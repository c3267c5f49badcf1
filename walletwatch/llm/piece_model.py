"""Parse the vocabulary and settings of a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Piece types, the BPE model type and field numbers, as defined by the SentencePiece protobuf schema.
KINDS = NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2
MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer", 5: "denormalizer"}
PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
TRAINER_FIELDS = {
    3: "model_type",
    24: "space_as_suffix",
    35: "byte_fallback",
    41: "begin",
    42: "end",
    44: "unknown",
}
NORMALIZER_FIELDS = {
    2: "character_map",
    3: "leading_space",
    4: "squeeze_spaces",
    5: "mark_spaces",
}
SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry, with `SPACE_MARK` replaced by a plain space in its text."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id, with its special-token and leading-space settings."""

    pieces: tuple[Piece, ...]
    begin_id: int
    end_id: int
    leading_space: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ValueError for settings under which encoding would not be exact."""
        fields = list(_parse_fields(content, MODEL_FIELDS))
        sections = dict(fields)
        trainer = dict(_parse_fields(sections.get("trainer", b""), TRAINER_FIELDS))
        normalizer, denormalizer = (
            dict(_parse_fields(sections.get(name, b""), NORMALIZER_FIELDS))
            for name in ("normalizer", "denormalizer")
        )
        pieces = tuple(_parse_piece(value) for name, value in fields if name == "piece")
        requirements = {
            "be of the merge type": trainer.get("model_type") == BPE_MODEL_TYPE,
            "fall back to bytes": trainer.get("byte_fallback"),
            "leave characters as they are": not (
                normalizer.get("character_map") or denormalizer.get("character_map")
            ),
            "keep and mark all spaces": not normalizer.get("squeeze_spaces", 1)
            and normalizer.get("mark_spaces", 1),
            "have spaces only at the start of pieces": not trainer.get(
                "space_as_suffix"
            )
            and not any(
                " " in piece.text.lstrip(" ")
                for piece in pieces
                if piece.kind == NORMAL
            ),
            "have no user-defined or unused pieces": all(
                piece.kind in KINDS for piece in pieces
            ),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the SentencePiece model must {' and '.join(unmet)}")
        return cls(
            pieces,
            begin_id=trainer.get("begin", 1),
            end_id=trainer.get("end", 2),
            leading_space=bool(normalizer.get("leading_space", 1)),
            unknown_surface=trainer.get("unknown", " ⁇ ".encode()),
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        return {
            NORMAL: piece.text.encode(),
            UNKNOWN: self.unknown_surface,
            CONTROL: b"",
        }[piece.kind]


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_parse_fields(message, PIECE_FIELDS))
    (score,) = struct.unpack("<f", fields.get("score", bytes(4)))
    return Piece(
        fields["text"].decode().replace(SPACE_MARK, " "),
        score,
        fields.get("kind", NORMAL),
    )


def _parse_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield (name, value) for each field of a protobuf message that is listed in `field_names`."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("this is not a SentencePiece model file")

"""Export dense layers as an ONNX graph so that other runtimes can serve a trained network.

The graph needs only a few ONNX protobuf messages. They are encoded directly, using the field
numbers from onnx.proto, to avoid an extra dependency.
"""

from collections.abc import Sequence

import numpy as np

INPUT_NAME = "float_input"
OUTPUT_NAME = "probability"

_IR_VERSION, _OPERATOR_SET, _FLOAT = 8, 13, 1


def build_dense_graph(layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> bytes:
    """Serialize (weights, bias) layers to ONNX, with ReLU hidden layers and a sigmoid output."""
    nodes = []
    initializers = []
    activation_name = INPUT_NAME
    for layer_num, (weights, bias) in enumerate(layers, start=1):
        is_last = layer_num == len(layers)
        initializers += [
            _encode_tensor(f"weights_{layer_num}", weights),
            _encode_tensor(f"bias_{layer_num}", bias),
        ]
        nodes.append(
            _encode_node(
                "Gemm",
                [activation_name, f"weights_{layer_num}", f"bias_{layer_num}"],
                f"sum_{layer_num}",
            )
        )
        activation_name = OUTPUT_NAME if is_last else f"layer_{layer_num}"
        nodes.append(
            _encode_node(
                "Sigmoid" if is_last else "Relu", [f"sum_{layer_num}"], activation_name
            )
        )
    input_info = _encode_value_info(INPUT_NAME, len(layers[0][0]))
    output_info = _encode_value_info(OUTPUT_NAME, 1)
    graph = _encode_message(
        {1: nodes, 2: "network", 5: initializers, 11: input_info, 12: output_info}
    )
    return _encode_message(
        {1: _IR_VERSION, 7: graph, 8: _encode_message({2: _OPERATOR_SET})}
    )


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message({1: inputs, 2: output, 4: op_type})


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    return _encode_message(
        {1: list(values.shape), 2: _FLOAT, 8: name, 9: values.astype("<f4").tobytes()}
    )


def _encode_value_info(name: str, width: int) -> bytes:
    """Encode a ValueInfoProto for a float tensor with a dynamic row count and `width` columns."""
    shape = _encode_message(
        {1: [_encode_message({2: "rows"}), _encode_message({1: width})]}
    )
    return _encode_message(
        {1: name, 2: _encode_message({1: _encode_message({1: _FLOAT, 2: shape})})}
    )


def _encode_message(fields: dict[int, int | str | bytes | list]) -> bytes:
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            else:
                payload = value.encode() if isinstance(value, str) else value
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(payload))
                    + payload
                )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )

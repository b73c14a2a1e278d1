"""Encoders that run pretrained language and vision networks."""

import os
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np

from pricewright.operators.encoders import NO_TOKENS, BatchEncoder, BatchModel, Encoder
from pricewright.sources.pictures import PictureReader

# Per-channel ImageNet means and standard deviations, which most vision models were trained with.
IMAGENET_MEANS = (0.485, 0.456, 0.406)
IMAGENET_STDS = (0.229, 0.224, 0.225)

# Loads a model inside a task and returns an object with the interface of an ONNX Runtime session.
SessionFactory = Callable[[], Any]


def make_onnx_session_factory(
    model: str | bytes, providers: Sequence[str] = ("CPUExecutionProvider",)
) -> SessionFactory:
    """Return a session factory for an ONNX model, given as bytes or as a path that every executor can read.

    Requires ``onnxruntime`` on the executors.
    """

    def open_session():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark sets this variable to the cores per task; by default ONNX Runtime would use every core on the machine.
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        return onnxruntime.InferenceSession(model, options, providers=list(providers))

    return open_session


def _sum_hidden_states(session, windows: Sequence[Sequence[int]]) -> list[np.ndarray]:
    """Sum the last hidden states for each window of token ids. Padding is masked and excluded from the sum."""
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.zeros(mask.shape, np.int64)
    ids[mask] = np.concatenate(windows)
    available_inputs = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "position_ids": np.arange(mask.shape[1]) * mask,
        "token_type_ids": np.zeros_like(ids),
    }
    (states,) = session.run(
        ["last_hidden_state"],
        {node.name: available_inputs[node.name] for node in session.get_inputs()},
    )
    return [
        state[:length].sum(axis=0, dtype=np.float64)
        for state, length in zip(states, lengths)
    ]


def build_text_network_encoder(
    name: str,
    session_factory: SessionFactory,
    tokenizer_json: str,
    max_tokens: int = 32_768,
    tokens_per_batch: int = 2_048,
) -> Encoder:
    """Build an encoder that mean-pools a language model's ``last_hidden_state``, without L2 normalisation.

    ``tokenizer_json`` is the content of the model's ``tokenizer.json``. Texts longer than ``max_tokens`` are split
    into windows, so every token contributes to the mean. Windows of similar length are batched together to minimise
    padding.
    """

    def load_model() -> BatchModel:
        from tokenizers import Tokenizer

        session = session_factory()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)

        def split_into_windows(text: str) -> list[list[int]]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            if not encoding.ids:
                raise ValueError(NO_TOKENS)
            encoding.truncate(max_content_tokens)
            with_special_tokens = tokenizer.post_process(encoding)
            return [
                window.ids
                for window in (with_special_tokens, *with_special_tokens.overflowing)
            ]

        def encode(texts: Sequence[str]) -> list[tuple[np.ndarray, int]]:
            windows = [
                (text_idx, ids)
                for text_idx, text in enumerate(texts)
                for ids in split_into_windows(text)
            ]
            windows.sort(key=lambda window: -len(window[1]))
            totals = [0.0] * len(texts)
            lengths = [0] * len(texts)
            while windows:
                batch_size = max(tokens_per_batch // len(windows[0][1]), 1)
                batch, windows = windows[:batch_size], windows[batch_size:]
                for (text_idx, ids), total in zip(
                    batch, _sum_hidden_states(session, [ids for _, ids in batch])
                ):
                    totals[text_idx] += total
                    lengths[text_idx] += len(ids)
            return [(total / length, length) for total, length in zip(totals, lengths)]

        return encode

    return BatchEncoder(name, load_model, batch_size=256)


def _compute_resampling_weights(source_size: int, target_size: int) -> np.ndarray:
    """Return the target x source weight matrix to resize one axis bilinearly, with antialiasing when downsampling."""
    centres = (np.arange(target_size) + 0.5) * source_size / target_size - 0.5
    weights = np.maximum(
        1
        - np.abs(np.arange(source_size) - centres[:, None])
        / max(source_size / target_size, 1),
        0,
    )
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def build_image_network_encoder(
    name: str,
    session_factory: SessionFactory,
    image_size: int = 224,
    means: Sequence[float] = IMAGENET_MEANS,
    stds: Sequence[float] = IMAGENET_STDS,
) -> Encoder:
    """Build an encoder that returns a vision model's ``pooler_output`` for each image.

    Images are resized to a square and normalised per channel.
    """

    def preprocess(pixels: np.ndarray) -> np.ndarray:
        channels = (
            ((pixels / 255 - means) / stds)
            .transpose(2, 0, 1)
            .astype(np.float32, order="C")
        )
        return (
            _compute_resampling_weights(pixels.shape[0], image_size)
            @ channels
            @ _compute_resampling_weights(pixels.shape[1], image_size).T
        )

    def load_model() -> BatchModel:
        session = session_factory()
        reader = PictureReader()

        def encode(contents: Sequence[bytes]) -> list[tuple[np.ndarray, int]]:
            images = [reader.rgb_pixels(content) for content in contents]
            (pooled,) = session.run(
                ["pooler_output"],
                {"pixel_values": np.stack(list(map(preprocess, images)))},
            )
            return [
                (vector, pixels.size // 3) for vector, pixels in zip(pooled, images)
            ]

        return encode

    return BatchEncoder(name, load_model, batch_size=16)

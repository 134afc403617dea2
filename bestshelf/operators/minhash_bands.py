"""MinHash band keys of names, computed with numpy inside ``mapInArrow``.

Self-contained (numpy, pyarrow, zlib), so it can be shipped to executors by
value.  Each gram is hashed once with CRC-32 (deterministic across
processes, unlike Python's salted ``hash``); the k MinHash functions are
universal hashes ``(a*h + b) mod p`` evaluated for all grams at once.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

PRIME = np.uint64((1 << 31) - 1)


def gram_list(name, n=3):
    """Distinct character n-grams; a name shorter than n is its own single gram."""
    if len(name) < n:
        return [name]
    return list({name[i:i + n] for i in range(len(name) - n + 1)})


def make_band_keys(rows_per_band, bands, seed):
    k = rows_per_band * bands
    rng = np.random.default_rng(seed)
    a = rng.integers(1, int(PRIME), size=k, dtype=np.int64).astype(np.uint64)
    b = rng.integers(0, int(PRIME), size=k, dtype=np.int64).astype(np.uint64)
    mix = rng.integers(1, 1 << 62, size=rows_per_band, dtype=np.int64).astype(np.uint64)

    def signature_keys(name):
        grams = gram_list(name)
        h = np.fromiter((zlib.crc32(g.encode("utf-8")) for g in grams), dtype=np.uint64,
                        count=len(grams))
        sig = ((a[:, None] * h[None, :] + b[:, None]) % PRIME).min(axis=1)
        return (sig.reshape(bands, rows_per_band) * mix[None, :]).sum(axis=1).astype(np.int64)

    def fn(batches):
        band_ids = np.arange(bands, dtype=np.int32)
        for batch in batches:
            names = batch.column("name").to_pylist()
            out_names, out_bands, out_keys = [], [], []
            for name in names:
                if name is None:
                    continue
                out_names.extend([name] * bands)
                out_bands.append(band_ids)
                out_keys.append(signature_keys(name))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_names, pa.string()),
                 pa.array(np.concatenate(out_bands) if out_bands else [], pa.int32()),
                 pa.array(np.concatenate(out_keys) if out_keys else [], pa.int64())],
                names=["name", "band", "key"])

    return fn


BAND_SCHEMA = "name string, band int, key long"

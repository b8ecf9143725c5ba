"""Vectorised distance kernels run inside Spark's Python workers via Arrow.

Spark has no vector-distance expression; the higher-order ``zip_with`` /
``aggregate`` form (see :mod:`vecsim.functions.vectors`) is exact but
interpreted row by row.  These kernels score whole blocks with NumPy matrix
products instead, in two steps that keep the result exact:

1. **Candidates.**  ``Σw(x−a)² = Σwx² − 2Σwxa + Σwa²`` via GEMM.  The expansion
   loses precision, so the test is widened by a slack that bounds its rounding
   error: for non-negative weights ``|Σwxa| ≤ (Σwx² + Σwa²)/2``, so the error is
   at most ``≈ (d+2)·ε·(Σwx² + Σwa²)``; we use ``1e-11·(Σwx² + Σwa²)``, about a
   thousand times that bound.
2. **Rescoring.**  Every candidate is recomputed from its differences,
   summed left to right over the dimensions, which is the definition used by
   the column expressions.  Only rescored values are compared or returned.

Every factory returns a closure that imports what it needs and references no
module-level helper, so workers can unpickle it without this package installed.
"""

from __future__ import annotations

# Relative width of the candidate slack on squared distances (see above).
SLACK = 1e-11
# Entries of an n × q block of squared distances held at once (≈ 32 MB).
BLOCK_ENTRIES = 4_000_000
# The same for single precision, whose rounding errors stay below 1.3e-5 at up to 100 terms, and the largest number it is used for.
SINGLE_SLACK = 4e-5
SINGLE_LIMIT = 1e8
# Profiles and entries of a block of a radius search, which should stay in the processor's cache.
BLOCK_ROWS = 2_000
CACHED_ENTRIES = 500_000
# Candidate pairs of a radius search rescored at once.
RESCORED = 16_384
# Candidate pairs of other searches rescored at once, and matches that leave a search together.
PIECE = 65_536


def make_radius_pieces(dims: int, weighted: bool):
    """``pieces(X, A, W, R)`` yields ``(node_rows, query_rows, distances)``, ``RESCORED`` pairs at most each.

    ``X`` is n × dims profiles, ``A``/``W`` q × dims centres and weights (``W``
    ignored when ``weighted`` is false) and ``R`` the q radii.  Together the
    pieces hold every pair with ``sqrt(Σ w·(x−a)²) <= R``; a negative radius
    matches nothing.

    Candidates come from one matrix product in single precision, whose slack is
    part of the coefficients.  Only profiles and queries with a number beyond
    ``SINGLE_LIMIT`` need double precision there.
    """
    slacks, limit = {"float32": SINGLE_SLACK, "float64": SLACK}, SINGLE_LIMIT
    block_rows, block_entries, piece = BLOCK_ROWS, CACHED_ENTRIES, RESCORED

    def candidates(X, A, W, R, precision):
        """Blocks of ``(node_rows, query_rows)`` that hold every match."""
        import numpy as np

        slack = slacks[precision]
        wa = W * A if weighted else A
        sa = np.einsum("ij,ij->i", wa, A)
        own = W if weighted else np.ones((len(A), 1))
        factors = np.hstack([own * (1.0 - slack), -2.0 * wa]).astype(precision).T
        # The last term covers numbers too small for single precision.
        most = np.where(R >= 0, R * R * (1.0 + slack) - sa * (1.0 - slack) + 1e-30, -np.inf).astype(precision)
        for i0 in range(0, len(X), block_rows):
            x = X[i0:i0 + block_rows]
            squares = x * x if weighted else np.einsum("ij,ij->i", x, x)[:, None]
            terms = np.hstack([squares, x]).astype(precision)
            width = max(1, block_entries // len(x))
            for j0 in range(0, len(A), width):
                near = terms @ factors[:, j0:j0 + width] <= most[j0:j0 + width]
                ii, jj = np.divmod(np.flatnonzero(near), near.shape[1])
                if ii.size:
                    yield ii + i0, jj + j0

    def gathered(blocks):
        """The same pairs, ``piece`` at a time."""
        import numpy as np

        held, size = [], 0
        for block in blocks:
            held.append(block)
            size += block[0].size
            if size >= piece:
                ii, jj = (np.concatenate(part) for part in zip(*held, strict=True))
                full = size - size % piece
                yield from ((ii[s:s + piece], jj[s:s + piece]) for s in range(0, full, piece))
                held, size = [(ii[full:], jj[full:])], size - full
        if size:
            yield tuple(np.concatenate(part) for part in zip(*held, strict=True))

    def pieces(X, A, W, R):
        import numpy as np

        if X.shape[0] == 0 or A.shape[0] == 0:
            return
        small_x = np.abs(X).max(axis=1) <= limit
        small_q = np.abs(A).max(axis=1) <= limit
        if weighted:
            small_q &= W.max(axis=1) <= limit
        columns = [np.ascontiguousarray(m.T) for m in ((X, A, W) if weighted else (X, A))]
        every_x, every_q = np.arange(len(X)), np.arange(len(A))
        parts = [(every_x[small_x], every_q[small_q], "float32"), (every_x[~small_x], every_q, "float64"),
                 (every_x[small_x], every_q[~small_q], "float64")]

        def rescored(ii, jj):
            acc, t, other = np.zeros(ii.size), np.empty(ii.size), np.empty(ii.size)
            for k in range(dims):
                # Clipping spares a buffered copy; all positions are valid.
                columns[0][k].take(ii, out=t, mode="clip")
                t -= columns[1][k].take(jj, out=other, mode="clip")
                t *= t
                if weighted:
                    t *= columns[2][k].take(jj, out=other, mode="clip")
                acc += t
            dist = np.sqrt(acc, out=acc)
            keep = dist <= R[jj]
            return ii[keep], jj[keep], dist[keep]

        for rows, asked, precision in parts:
            if not (rows.size and asked.size):
                continue
            x = X if rows.size == len(X) else X[rows]
            a, w, r = (A, W, R) if asked.size == len(A) else (A[asked], W[asked] if weighted else None, R[asked])
            for ii, jj in gathered(candidates(x, a, w, r, precision)):
                found = rescored(rows[ii], asked[jj])
                if found[0].size:
                    yield found

    return pieces


def make_radius_scorer(dims: int, weighted: bool):
    """``score(X, A, W, R)``: all pieces of :func:`make_radius_pieces` as one, for results of bounded size."""
    pieces = make_radius_pieces(dims, weighted)

    def score(X, A, W, R):
        import numpy as np

        found = list(pieces(X, A, W, R))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float64)
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    return score


def make_radius_cogroup_kernel(dims: int, weighted: bool, node_key: str = "node_id",
                               query_key: str = "query_id"):
    """Cogroup kernel: one tile of profiles × one tile of queries -> matches."""
    score = make_radius_scorer(dims, weighted)

    def kernel(nodes, queries):
        import numpy as np
        import pyarrow as pa

        def matrix(col, n):
            arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
            if n == 0:
                return np.empty((0, dims))
            vals = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            if vals.size != n * dims:
                raise ValueError(f"vectors must have {dims} elements")
            return vals.reshape(n, dims)

        n, q = nodes.num_rows, queries.num_rows
        X = matrix(nodes.column("features"), n)
        A = matrix(queries.column("center"), q)
        W = matrix(queries.column("weights"), q) if weighted else None
        R = queries.column("radius").to_numpy(zero_copy_only=False).astype(np.float64)
        ii, jj, dd = score(X, A, W, R)
        nid = nodes.column(node_key).combine_chunks()
        qid = queries.column(query_key).combine_chunks()
        return pa.table({
            query_key: qid.take(pa.array(jj, pa.int64())),
            node_key: nid.take(pa.array(ii, pa.int64())),
            "distance": pa.array(dd, pa.float64()),
        })

    return kernel


def make_radius_map_kernel(dims: int, weighted: bool, query_broadcasts: list, node_key: str = "node_id",
                           query_key: str = "query_id", pieces=None):
    """``mapInArrow`` kernel: profile batches against broadcast queries, in one pass over the profiles.

    Each broadcast holds one chunk of the queries as ``(query_ids, A, W, R)``
    NumPy arrays.  Matches leave in batches of less than twice ``PIECE`` rows,
    however many there are.  ``pieces`` replaces :func:`make_radius_pieces`.
    """
    pieces, enough = pieces or make_radius_pieces(dims, weighted), PIECE

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        def flushed(nid, qid_arr, held):
            ii, jj, dd = (np.concatenate(part) for part in zip(*held, strict=True))
            return pa.RecordBatch.from_arrays(
                [qid_arr.take(pa.array(jj, pa.int64())), nid.take(pa.array(ii, pa.int64())),
                 pa.array(dd, pa.float64())],
                names=[query_key, node_key, "distance"])

        chunks = [(pa.array(b.value[0]), *b.value[1:]) for b in query_broadcasts]
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            col = batch.column(batch.schema.get_field_index("features"))
            vals = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            if vals.size != n * dims:
                raise ValueError(f"vectors must have {dims} elements")
            X = vals.reshape(n, dims)
            nid = batch.column(batch.schema.get_field_index(node_key))
            for qid_arr, A, W, R in chunks:
                held, rows = [], 0
                for found in pieces(X, A, W, R):
                    held.append(found)
                    rows += found[0].size
                    if rows >= enough:
                        yield flushed(nid, qid_arr, held)
                        held, rows = [], 0
                if held:
                    yield flushed(nid, qid_arr, held)

    return kernel


def make_checked_pieces(mean, components, rounding: float):
    """Pieces of an unweighted search that takes its candidates from a projected space and measures them on all dimensions.

    A projection onto orthonormal ``components`` lengthens no difference, so every
    match is a candidate; ``rounding`` is the share of a vector's length by which
    rounding errors may do so.  Arguments and results are those of :func:`make_radius_pieces`.
    """
    near = make_radius_pieces(len(components), False)

    def pieces(X, A, W, R):
        import numpy as np

        centres = A - mean
        reach = np.where(R >= 0, R + rounding * (np.sqrt(np.einsum("ij,ij->i", centres, centres)) + R), R)
        x, a = np.ascontiguousarray(X.T), np.ascontiguousarray(A.T)
        for ii, jj, _ in near((X - mean) @ components.T, centres @ components.T, None, reach):
            acc, t, other = np.zeros(ii.size), np.empty(ii.size), np.empty(ii.size)
            for k in range(len(x)):
                x[k].take(ii, out=t, mode="clip")
                t -= a[k].take(jj, out=other, mode="clip")
                t *= t
                acc += t
            dist = np.sqrt(acc, out=acc)
            keep = dist <= R[jj]
            if keep.any():
                yield ii[keep], jj[keep], dist[keep]

    return pieces


def make_overlap_map_kernel(dims: int, weighted_chunks: list, plain_chunks: list, space=None):
    """``mapInArrow`` kernel: how many profiles match each query in a weighted search, in an unweighted one, and in both.

    The chunks are broadcast queries as in :func:`make_radius_map_kernel`.  With ``space``, a mean
    and orthonormal components, the unweighted search compares projections.  A task
    returns one row for each query with a match.
    """
    first, second = make_radius_pieces(dims, True), make_radius_pieces(dims if space is None else len(space[1]), False)
    marks = 16 * BLOCK_ENTRIES

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        chunks = [[b.value for b in part] for part in (weighted_chunks, plain_chunks)]
        ids, place = np.unique(np.concatenate([c[0] for part in chunks for c in part]), return_inverse=True)
        counts, rows = np.zeros((3, len(ids)), np.int64), max(1, marks // max(1, len(ids)))
        cuts = np.cumsum([0, *(len(c[0]) for part in chunks for c in part)])
        places = [place[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for batch in batches:
            vals = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            if vals.size != batch.num_rows * dims:
                raise ValueError(f"vectors must have {dims} elements")
            every = vals.astype(np.float64, copy=False).reshape(-1, dims)
            for begin in range(0, len(every), rows):
                X = every[begin:begin + rows]
                hit = np.zeros((len(X), len(ids)), bool)
                for (_, A, W, R), at in zip(chunks[0], places, strict=False):
                    for ii, jj, _ in first(X, A, W, R):
                        hit[ii, at[jj]] = True
                        counts[0] += np.bincount(at[jj], minlength=len(ids))
                if space is not None:
                    # Summed dimension by dimension, as wherever vectors are projected.
                    P = np.zeros((len(X), len(space[1])))
                    for d in range(dims):
                        P += (X[:, d] - space[0][d])[:, None] * space[1][:, d]
                    X = P
                for (_, A, W, R), at in zip(chunks[1], places[len(chunks[0]):], strict=True):
                    for ii, jj, _ in second(X, A, W, R):
                        query = at[jj]
                        counts[1] += np.bincount(query, minlength=len(ids))
                        counts[2] += np.bincount(query[hit[ii, query]], minlength=len(ids))
        found = np.flatnonzero(counts[0] + counts[1])
        if found.size:
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), *(pa.array(c[found]) for c in counts)], ["query_id", "n_a", "n_b", "n_common"])

    return kernel


def make_nearest_map_kernel(dims: int, weighted: bool, query_broadcasts: list, nearest: int, node_key: str = "node_id",
                            query_key: str = "query_id"):
    """Like :func:`make_radius_map_kernel`, but each task returns only every query's ``nearest`` closest matches.

    Ties go to the smaller node.  Once a query has enough matches, its radius
    shrinks to the farthest of them, so later profiles are compared to that.
    """
    pieces, enough = make_radius_pieces(dims, weighted), PIECE

    def kernel(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        order = [("query", "ascending"), ("distance", "ascending"), ("node", "ascending")]
        chunks = [(pa.array(b.value[0]), *b.value[1:3], b.value[3].copy()) for b in query_broadcasts]
        held, kept, added = [[] for _ in chunks], [0] * len(chunks), [0] * len(chunks)

        def cut(c):
            """Keep the closest matches of chunk ``c`` and shrink the radii."""
            table = pa.concat_tables(held[c]).combine_chunks()
            table = table.take(pc.sort_indices(table, sort_keys=order, null_placement="at_start"))
            query = table.column("query").to_numpy()
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = np.flatnonzero(rank == nearest - 1)
            chunks[c][3][query[last]] = table.column("distance").to_numpy()[last]
            table = table.filter(pa.array(rank < nearest))
            held[c], kept[c], added[c] = [table], table.num_rows, 0

        for batch in batches:
            if not batch.num_rows:
                continue
            vals = batch.column(batch.schema.get_field_index("features")).flatten().to_numpy(zero_copy_only=False)
            if vals.size != batch.num_rows * dims:
                raise ValueError(f"vectors must have {dims} elements")
            X = vals.astype(np.float64, copy=False).reshape(-1, dims)
            nid = batch.column(batch.schema.get_field_index(node_key))
            for c, (_, A, W, R) in enumerate(chunks):
                for ii, jj, dd in pieces(X, A, W, R):
                    held[c].append(pa.table({"query": jj, "distance": dd, "node": nid.take(pa.array(ii, pa.int64()))}))
                    added[c] += ii.size
                    if added[c] >= max(enough, kept[c]):
                        cut(c)
        for c, (qids, *_) in enumerate(chunks):
            if held[c]:
                cut(c)
                for part in held[c][0].to_batches(max_chunksize=enough):
                    yield pa.RecordBatch.from_arrays([qids.take(part.column("query")), part.column("node"), part.column("distance")],
                                                     names=[query_key, node_key, "distance"])

    return kernel


def make_knn_cogroup_kernel(dims: int, k: int):
    """Cogroup kernel: source tile × destination tile -> each source's local top k.

    Ranking is by exact Euclidean distance, ties to the smaller destination id;
    a source never ranks itself (matched by id, even at distance 0).  Keeping
    the exact local top k per tile pair makes the global top k a merge.
    """
    slack_rel, block_entries, piece = SLACK, BLOCK_ENTRIES, PIECE

    def kernel(src, dst):
        import numpy as np
        import pyarrow as pa

        def matrix(col, n):
            arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
            if n == 0:
                return np.empty((0, dims))
            vals = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            if vals.size != n * dims:
                raise ValueError(f"vectors must have {dims} elements")
            return vals.reshape(n, dims)

        ns_, nd_ = src.num_rows, dst.num_rows
        out_schema = pa.schema([("src", pa.string()), ("dst", pa.string()), ("distance", pa.float64())])
        if ns_ == 0 or nd_ == 0 or k <= 0:
            return out_schema.empty_table()
        Xs = matrix(src.column("features"), ns_)
        Xd = matrix(dst.column("features"), nd_)
        sid = src.column("node_id").combine_chunks()
        did = dst.column("node_id").combine_chunks()
        s_list = sid.to_pylist()
        d_list = did.to_pylist()
        d_pos = {v: i for i, v in enumerate(d_list)}
        self_pos = np.array([d_pos.get(v, -1) for v in s_list], dtype=np.int64)
        order = np.argsort(np.array(d_list, dtype=object), kind="stable")
        d_rank = np.empty(nd_, dtype=np.int64)
        d_rank[order] = np.arange(nd_)
        n2s = np.einsum("ij,ij->i", Xs, Xs)
        n2d = np.einsum("ij,ij->i", Xd, Xd)
        n2d_max = float(n2d.max())
        minus_twice = -2.0 * Xd.T
        out_i, out_j, out_d = [], [], []
        rc = max(1, min(ns_, block_entries // nd_))
        for r0 in range(0, ns_, rc):
            r1 = min(ns_, r0 + rc)
            approx = Xs[r0:r1] @ minus_twice
            approx += n2d
            approx += n2s[r0:r1, None]
            slack = 2.0 * slack_rel * (n2s[r0:r1] + n2d_max)
            sp = self_pos[r0:r1]
            has_self = sp >= 0
            rows = np.nonzero(has_self)[0]
            approx[rows, sp[has_self]] = np.inf
            avail = nd_ - has_self.astype(np.int64)
            kk = np.minimum(k, avail)
            kmax = int(kk.max()) if kk.size else 0
            if kmax <= 0:
                continue
            part = np.partition(approx, kmax - 1, axis=1)[:, :kmax]
            part.sort(axis=1)
            kth = part[np.arange(r1 - r0), np.maximum(kk - 1, 0)]
            kth = np.where(kk > 0, kth, -np.inf)
            cand = approx <= (kth + slack)[:, None]
            ii, jj = np.nonzero(cand)
            for s in range(0, ii.size, piece):
                i_, j_ = ii[s:s + piece], jj[s:s + piece]
                xi, xj = Xs[r0 + i_], Xd[j_]
                acc = np.zeros(i_.size)
                for c in range(dims):
                    t = xi[:, c] - xj[:, c]
                    acc += t * t
                out_i.append(i_ + r0)
                out_j.append(j_)
                out_d.append(np.sqrt(acc))
        if not out_i:
            return out_schema.empty_table()
        ii = np.concatenate(out_i)
        jj = np.concatenate(out_j)
        dd = np.concatenate(out_d)
        o = np.lexsort((d_rank[jj], dd, ii))
        ii, jj, dd = ii[o], jj[o], dd[o]
        first = np.searchsorted(ii, ii, side="left")
        pos = np.arange(ii.size) - first
        keep = pos < k
        ii, jj, dd = ii[keep], jj[keep], dd[keep]
        return pa.table({
            "src": sid.take(pa.array(ii, pa.int64())).cast(pa.string()),
            "dst": did.take(pa.array(jj, pa.int64())).cast(pa.string()),
            "distance": pa.array(dd, pa.float64()),
        })

    return kernel


def make_pair_blocks_kernel(dims: int, nearest: int | None = None):
    """``mapInArrow`` kernel: pairs of blocks -> every ordered pair of their members, each scored once.

    A row holds two blocks, ``src`` and ``dst``, as lists of ``node_id, features``, and
    ``same`` if they are one block.  Pairs leave some ten thousand at a time.
    With ``nearest``, only each member's ``nearest + 1`` closest of the other block leave,
    ties to the smaller id; one of them may be the member itself.
    """
    entries, slack = CACHED_ENTRIES // 8, SLACK

    def kernel(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        names = ["src", "dst", "distance"]

        def block(members):
            ids, features = members.values.flatten()
            vals = features.flatten().to_numpy(zero_copy_only=False)
            if vals.size != len(ids) * dims:
                raise ValueError(f"vectors must have {dims} elements")
            return ids, np.ascontiguousarray(vals.reshape(-1, dims).T)

        def distances(X, Y):
            """Rows of distances, some at a time, summed from the first dimension to the last."""
            step = max(1, entries // Y.shape[1])
            for s in range(0, X.shape[1], step):
                x = X[:, s:s + step]
                total, t = np.zeros((x.shape[1], Y.shape[1])), np.empty((x.shape[1], Y.shape[1]))
                for c in range(dims):
                    np.subtract(x[c][:, None], Y[c], out=t)
                    t *= t
                    total += t
                yield s, np.sqrt(total, out=total)

        def closest(sid, did, X, Y, near, wide):
            """Candidates by ``near``, squared distances up to ``wide``, then ranked by their exact distance."""
            wanted, place = min(nearest + 1, len(did)), np.empty(len(did), np.int64)
            place[pc.sort_indices(did).to_numpy()] = np.arange(len(did))
            limit = np.partition(near, wanted - 1, axis=1)[:, wanted - 1] + wide
            # Numbers too large to be squared compare as unknown and stay.
            ii, jj = np.nonzero(~(near > limit[:, None]))
            total = np.zeros(ii.size)
            for x, y in zip(X, Y, strict=True):
                total += (x[ii] - y[jj]) ** 2
            distance = np.sqrt(total, out=total)
            o = np.lexsort((place[jj], distance, ii))
            ii, jj, distance = ii[o], jj[o], distance[o]
            keep = np.arange(ii.size) - np.searchsorted(ii, ii) < wanted
            return pa.RecordBatch.from_arrays([sid.take(pa.array(ii[keep])), did.take(pa.array(jj[keep])), pa.array(distance[keep])], names)

        for batch in batches:
            for src, dst, same in zip(*(batch.column(name) for name in ("src", "dst", "same")), strict=True):
                (sid, X), (did, Y), same = block(src), block(dst), same.as_py()
                if nearest is not None:
                    x2, y2 = np.einsum("ij,ij->j", X, X), np.einsum("ij,ij->j", Y, Y)
                    near = (-2.0 * X.T) @ Y
                    near += x2[:, None]
                    near += y2
                    wide = 2.0 * slack * (x2.max() + y2.max())
                    yield closest(sid, did, X, Y, near, wide)
                    if not same:
                        yield closest(did, sid, Y, X, np.ascontiguousarray(near.T), wide)
                    continue
                others = None
                for s, part in distances(X, Y):
                    rows = len(part)
                    if others is None or len(others) != part.size:
                        others = pa.concat_arrays([did] * rows)
                    own, distance = sid.take(pa.array(np.repeat(np.arange(s, s + rows), len(did)))), pa.array(part.ravel())
                    yield pa.RecordBatch.from_arrays([own, others, distance], names)
                    if not same:
                        yield pa.RecordBatch.from_arrays([others, own, distance], names)

    return kernel


def make_nearest_centroid_kernel(dims: int, centroid_ids, centroids, keep_features: bool = False,
                                 emit: str = "labels"):
    """``mapInArrow`` kernel: label each profile with its nearest centroid.

    ``centroids`` is a K × dims array (a bounded table shipped with the
    closure); ties go to the smaller cluster id.  With ``emit="labels"`` it
    yields node_id, cluster_id and the exact Euclidean distance, plus the
    features when ``keep_features``.  With ``emit="sums"`` it yields one row
    per cluster present in a batch: cluster_id, n (members) and sums (the
    per-dimension sum of their features), so a k-means update step ships
    K rows per batch instead of every profile.
    """
    import numpy as np

    C = np.asarray(centroids, dtype=np.float64).reshape(-1, dims)
    cids = np.asarray(centroid_ids, dtype=np.int64)
    order = np.argsort(cids, kind="stable")
    C, cids = C[order], cids[order]
    slack_rel, block_entries = SLACK, BLOCK_ENTRIES

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        n2c = np.einsum("ij,ij->i", C, C)
        kc = C.shape[0]
        for batch in batches:
            n = batch.num_rows
            if n == 0 or kc == 0:
                continue
            col = batch.column(batch.schema.get_field_index("features"))
            vals = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            if vals.size != n * dims:
                raise ValueError(f"vectors must have {dims} elements")
            X = vals.reshape(n, dims)
            n2x = np.einsum("ij,ij->i", X, X)
            best_j = np.empty(n, np.int64)
            best_d = np.empty(n, np.float64)
            rc = max(1, min(n, block_entries // kc))
            for r0 in range(0, n, rc):
                r1 = min(n, r0 + rc)
                approx = n2x[r0:r1, None] + n2c[None, :] - 2.0 * (X[r0:r1] @ C.T)
                mn = approx.min(axis=1)
                thr = mn + 2.0 * slack_rel * (n2x[r0:r1] + n2c.max())
                ii, jj = np.nonzero(approx <= thr[:, None])
                xi, cj = X[r0 + ii], C[jj]
                acc = np.zeros(ii.size)
                for c in range(dims):
                    t = xi[:, c] - cj[:, c]
                    acc += t * t
                d = np.sqrt(acc)
                o = np.lexsort((jj, d, ii))
                ii, jj, d = ii[o], jj[o], d[o]
                first = np.r_[True, ii[1:] != ii[:-1]]
                best_j[r0 + ii[first]] = jj[first]
                best_d[r0 + ii[first]] = d[first]
            if emit == "sums":
                present = np.unique(best_j)
                counts = np.bincount(best_j, minlength=kc)[present]
                sums = np.zeros((kc, dims))
                np.add.at(sums, best_j, X)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cids[present].astype(np.int32), pa.int32()),
                     pa.array(counts.astype(np.int64), pa.int64()),
                     pa.FixedSizeListArray.from_arrays(pa.array(sums[present].ravel(), pa.float64()), dims)
                     .cast(pa.list_(pa.float64()))],
                    names=["cluster_id", "n", "sums"])
                continue
            nid = batch.column(batch.schema.get_field_index("node_id"))
            arrays = [nid, pa.array(cids[best_j].astype(np.int32), pa.int32()), pa.array(best_d, pa.float64())]
            names = ["node_id", "cluster_id", "distance"]
            if keep_features:
                arrays.append(col)
                names.append("features")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return kernel


def make_probed_block_kernel(dims: int, probes_broadcast, node_key: str = "node_id",
                             query_key: str = "query_id"):
    """``mapInArrow`` kernel: score members against the queries that probe their block.

    ``probes_broadcast.value`` is ``(query_ids, A, W, R, probe_blocks,
    probe_rows)``: the probing queries' vectors and, per probe, its block id
    and the query's row in ``A``.  Each batch row carries ``block_id``; a
    member is scored only against the queries probing its block, with the
    same exact kernel as the full search.  Emits query_key, node_key,
    distance, block_id.
    """
    pieces, enough = make_radius_pieces(dims, True), PIECE

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        qids, A, W, R, pb, prow = probes_broadcast.value
        qid_arr = pa.array(qids)

        def flushed(nid, held):
            ii, qq, dd, bb = (np.concatenate(part) for part in zip(*held, strict=True))
            return pa.RecordBatch.from_arrays(
                [qid_arr.take(pa.array(qq, pa.int64())), nid.take(pa.array(ii, pa.int64())),
                 pa.array(dd, pa.float64()), pa.array(bb, pa.int32())],
                names=[query_key, node_key, "distance", "block_id"])

        order = np.argsort(pb, kind="stable")
        pb_sorted, prow_sorted = pb[order], prow[order]
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            col = batch.column(batch.schema.get_field_index("features"))
            vals = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            if vals.size != n * dims:
                raise ValueError(f"vectors must have {dims} elements")
            X = vals.reshape(n, dims)
            blk = batch.column(batch.schema.get_field_index("block_id")).to_numpy(zero_copy_only=False)
            nid = batch.column(batch.schema.get_field_index(node_key))
            held, n_held = [], 0
            for b in np.unique(blk):
                lo, hi = np.searchsorted(pb_sorted, b, "left"), np.searchsorted(pb_sorted, b, "right")
                if lo == hi:
                    continue
                rows = np.nonzero(blk == b)[0]
                qrows = prow_sorted[lo:hi]
                for ii, jj, dd in pieces(X[rows], A[qrows], W[qrows], R[qrows]):
                    held.append((rows[ii], qrows[jj], dd, np.full(ii.size, b, np.int32)))
                    n_held += ii.size
                    if n_held >= enough:
                        yield flushed(nid, held)
                        held, n_held = [], 0
            if held:
                yield flushed(nid, held)

    return kernel


def make_nearest_seed_kernel(dims: int, fanout: int, columns: list[str]):
    """Cogroup kernel: members of a node × its seeds -> the members, each with its seed's child node."""
    block_entries = BLOCK_ENTRIES

    def kernel(members, seeds):
        import numpy as np
        import pyarrow as pa

        def matrix(table):
            return table.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)

        members = members.select(columns)
        if not members.num_rows:
            return members
        X, S = matrix(members), matrix(seeds)
        numbers = seeds.column("seed").to_numpy() - 1
        nearest = np.empty(len(X), np.int64)
        half = np.einsum("ij,ij->i", S, S) / 2
        step = max(1, block_entries // len(S))
        for i in range(0, len(X), step):
            nearest[i:i + step] = numbers[np.argmin(half - X[i:i + step] @ S.T, axis=1)]
        node = members.column("node").to_numpy().astype(np.int64) * fanout + nearest
        return members.set_column(columns.index("node"), "node", pa.array(node.astype(np.int32)))

    return kernel


def make_leaf_search_kernel(dims: int, wanted: int, leaves_path: str, slice_rows: int, list_visits: bool = False):
    """``mapInArrow`` kernel: groups of leaves -> each point's ``wanted`` nearest members of all leaves, nearest first.

    A row ``nodes, slice`` stands for up to ``slice_rows`` points of these leaves.  They search
    their own leaves first and then the others from near to far, each read from where it is
    stored.  What a point has found so far limits how far it still looks, so most leaves are
    left out.  Points find themselves like any other member; ties go to the smaller id.
    ``leaves_path`` is a Parquet folder with ``node, lo, hi, files`` for every leaf.  With
    ``list_visits`` the visits are returned, not the members found.

    Members are preselected in single precision, widened by ten times its rounding error,
    and then measured from their differences in double precision.
    """
    block_entries, piece, slack_rel, tiny = BLOCK_ENTRIES // 4, PIECE, 4e-5, 1e-20

    def kernel(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyarrow import fs

        def read(paths, **options):
            found = [fs.FileSystem.from_uri(path) for path in paths]
            return pa.concat_tables([pq.read_table(inner, filesystem=system, partitioning=None, use_threads=False, **options) for system, inner in found])

        def matrix(table, name="features"):
            return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)

        def nearest(held):
            table = pa.concat_tables(held).sort_by([("row", "ascending"), ("distance", "ascending"), ("dst", "ascending")])
            row = table.column("row").to_numpy()
            return table.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < wanted))

        leaves = read([leaves_path])
        nodes, lo, hi, files = leaves.column("node").to_numpy(), matrix(leaves, "lo"), matrix(leaves, "hi"), leaves.column("files").to_pylist()

        def members(leaf, columns):
            return read(files[leaf], columns=columns, filters=[("node", "=", int(nodes[leaf]))])

        def search(group, number):
            homes = np.nonzero(np.isin(nodes, group))[0]
            own = pa.concat_tables([members(leaf, ["node_id", "features", "is_point"]) for leaf in homes])
            points = own.filter(own.column("is_point")).slice(number * slice_rows, slice_rows)
            P = matrix(points)
            center, near, by_column = P.mean(axis=0), np.full((len(P), wanted), np.inf), np.ascontiguousarray(P.T)
            Q, n2p = P - center, np.einsum("ij,ij->i", P, P)
            n2q = np.einsum("ij,ij->i", Q, Q)
            apart = np.sqrt((np.maximum(np.maximum(lo - P.max(axis=0), P.min(axis=0) - hi), 0.0) ** 2).sum(axis=1))
            order = np.argsort((((lo + hi) / 2 - center) ** 2).sum(axis=1), kind="stable")
            held, n_held, visits = [], 0, []
            for leaf in [*homes, *order[~np.isin(order, homes)]]:
                # Boxes count as a little nearer than computed, for rounding.
                bound = near[:, -1] * (1 + 1e-9)
                if apart[leaf] > bound.max():
                    continue
                gap = np.sqrt((np.maximum(np.maximum(lo[leaf] - P, P - hi[leaf]), 0.0) ** 2).sum(axis=1))
                rows = np.nonzero(gap <= bound)[0]
                if not rows.size:
                    continue
                if list_visits:
                    visits.append(pa.table({"node": pa.array(np.full(rows.size, nodes[leaf], np.int32)), "src": points.column("node_id").take(rows),
                                            "features": points.column("features").take(rows), "bound": near[rows, -1]}))
                there = members(leaf, ["node_id", "features"])
                ids, X = there.column("node_id").combine_chunks(), matrix(there)
                place = np.empty(len(X), np.int64)
                place[pc.sort_indices(ids).to_numpy()] = np.arange(len(X))
                C, columns = X - center, np.ascontiguousarray(X.T)
                n2c = np.einsum("ij,ij->i", C, C)
                # Members count as nearer by their own share of the slack, so one far off does not widen it for the others.
                nearer = n2c - slack_rel * n2c - tiny * np.einsum("ij,ij->i", X, X)
                slack = slack_rel * n2q[rows] + tiny * n2p[rows] + 1e-30
                kind = np.float32 if max(n2c.max(), n2q.max()) < 1e30 else np.float64
                left, right = np.column_stack([Q[rows], np.ones(rows.size)]).astype(kind), np.vstack([-2.0 * C.T, nearer]).astype(kind)
                step = max(1, block_entries // len(X))
                for s in range(0, rows.size, step):
                    r, wide = rows[s:s + step], slack[s:s + step]
                    approx = left[s:s + step] @ right
                    limit = near[r, -1] ** 2 - n2q[r] + wide
                    close = approx <= limit[:, None].astype(kind)
                    if len(X) > wanted and np.count_nonzero(close) > 2 * r.size:
                        kth = np.partition(approx, wanted - 1, axis=1)[:, wanted - 1].astype(float)
                        # Members that near cannot lie much farther from the center than the point itself.
                        limit = np.minimum(limit, kth + wide + 5 * slack_rel * (n2q[r] + np.maximum(kth + n2q[r], 0.0)))
                        close = approx <= limit[:, None].astype(kind)
                    ii, jj = np.divmod(np.flatnonzero(close), len(X))
                    distance, src = np.zeros(ii.size), r[ii]
                    for c in range(dims):
                        distance += (by_column[c][src] - columns[c][jj]) ** 2
                    distance = np.sqrt(distance)
                    keep = distance <= near[r[ii], -1]
                    ii, jj, distance = ii[keep], jj[keep], distance[keep]
                    o = np.lexsort((place[jj], distance, ii))
                    ii, jj, distance = ii[o], jj[o], distance[o]
                    rank = np.arange(ii.size) - np.searchsorted(ii, ii)
                    keep = rank < wanted
                    ii, jj, distance, rank = ii[keep], jj[keep], distance[keep], rank[keep]
                    if ii.size:
                        fresh = np.full((r.size, wanted), np.inf)
                        fresh[ii, rank] = distance
                        near[r] = np.sort(np.hstack([near[r], fresh]), axis=1)[:, :wanted]
                        held.append(pa.table({"row": r[ii], "distance": distance, "dst": ids.take(pa.array(jj))}))
                        n_held += ii.size
                if n_held > 4 * near.size + piece:
                    held = [nearest(held)]
                    n_held = held[0].num_rows
            if list_visits:
                return pa.concat_tables(visits)
            found = nearest(held).combine_chunks()
            pairs = pa.StructArray.from_arrays([found.column(name).combine_chunks() for name in ("distance", "dst")], ["distance", "dst"])
            starts = np.searchsorted(found.column("row").to_numpy(), np.arange(len(P) + 1)).astype(np.int32)
            return pa.table({"point": points.column("node_id"), "near": pa.ListArray.from_arrays(pa.array(starts), pairs)})

        for batch in batches:
            for group, number in zip(batch.column("nodes").to_pylist(), batch.column("slice").to_pylist(), strict=True):
                yield from search(group, number).to_batches()

    return kernel

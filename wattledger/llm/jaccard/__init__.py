"""Exact Jaccard self-join on word shingles using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

``sets`` sorts each text's shingles by ascending frequency and groups highly similar sets into families,
delta-encoded against a leader. ``index`` generates candidate family pairs, skipping the rest of an index block
at the first entry that fails the position filter. ``overlaps`` computes the leaders' overlaps and derives the
other members' overlaps from their deltas. ``join`` aggregates the resulting links into one row per document.
"""

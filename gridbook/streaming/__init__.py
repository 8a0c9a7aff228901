"""Tables that are updated incrementally as pages and result messages arrive.

Data can arrive weeks late and is never dropped, so a watermark could never evict state. Unbounded state is therefore
kept in Parquet tables rather than in the state store. Results do not depend on arrival order, batching or restarts.
"""

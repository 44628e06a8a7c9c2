"""Writers: the idempotent changelog sink, warehouse partitions and table refreshes."""

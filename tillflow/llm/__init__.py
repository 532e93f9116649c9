"""Operations on text corpora: cleaning, deduplication, filtering, packing and sharding."""

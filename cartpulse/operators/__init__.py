"""DataFrame -> DataFrame transforms.  Batch and streaming jobs share them."""

"""DataFrame operators: joins, marts, integrity checks, sampling, sketches, versioning."""

import os

# Several models are fitted concurrently, so limit BLAS threads to avoid oversubscribing the CPU.
os.environ.setdefault("OMP_NUM_THREADS", "1")

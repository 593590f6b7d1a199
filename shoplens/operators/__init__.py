"""DataFrame-to-DataFrame building blocks. Each works on batch and streaming
input alike unless its docstring says otherwise."""

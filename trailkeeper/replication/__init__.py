"""Jobs that modify replicas: policy-based loads, repairs and transfers between replicas."""

"""Fraud investigation reports on wallets, devices, agents and money flows."""

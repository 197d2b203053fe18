"""The financial warehouse: exchange rates, suppliers, and transactions in US dollars."""

from quoteloom.llm.cli import main

main()

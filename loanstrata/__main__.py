from loanstrata.cli import main

main()
